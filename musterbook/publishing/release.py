"""Build a de-identified person-year dataset of the reported workforce for researchers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count_if, desc_nulls_last, floor

from musterbook.operators.anonymity import suppress_quasi_identifiers, pseudonymize
from musterbook.operators.selection import top_per_group
from musterbook.publishing.publication import open_census
from musterbook.sources.layout import text
from musterbook.sources.schemas import PERSON_KEY
from musterbook.sources.scratch import materialize, resolve_output_folder
from musterbook.sources.yearly_table import YearlyTable, write_report

# Suppressed in reverse order, starting with the last column.
QUASI_IDENTIFIERS = ("employee_category", "gender", "age_band", "mau_code", "ethnic")
AGE_BAND_YEARS = 10
SALARY_BAND = 10_000

_TIE_BREAKERS = ("employee_category", "gender", "age", "mau_code", "ethnic")
_RELEASE_LAYOUT = {
    "cyear": "int",
    "person_key": "string",
    "traits_shown": "int",
    **text(*QUASI_IDENTIFIERS),
    "age_band": "int",
    "salary_band": "bigint",
}


def research_release(
    spark: SparkSession,
    source: str,
    secret: bytes | str,
    target: str | None = None,
    k: int = 5,
) -> DataFrame:
    """Release one pseudonymized row per reported person and year, suppressing rare quasi-identifier combinations.

    At least ``k`` rows in a year share each combination of unsuppressed quasi-identifiers. Rows that fit no such
    group are withheld and counted in ``withheld_rows`` in ``target``; the rest overwrite ``research_release`` there.
    A person's ``person_key`` is stable across years and across releases made with the same ``secret``.
    """
    person_key = pseudonymize(
        spark, "pers_id", secret.encode() if isinstance(secret, str) else secret
    )
    census = open_census(spark, source)
    folder = resolve_output_folder(spark, target)
    positions_df = census.person_position_job(
        *PERSON_KEY, "ipeds_flag", "anl_sal", *_TIE_BREAKERS
    )
    census.extracts.require()
    sort_order = [desc_nulls_last("anl_sal"), *map(asc_nulls_last, _TIE_BREAKERS)]
    people_df = top_per_group(
        positions_df.filter(col("ipeds_flag") == "Y"), PERSON_KEY, sort_order, 1
    ).withColumns(
        {
            "person_key": person_key,
            "age_band": floor(col("age") / AGE_BAND_YEARS) * AGE_BAND_YEARS,
            "salary_band": floor(col("anl_sal") / SALARY_BAND) * SALARY_BAND,
        }
    )
    pseudonymized_df = materialize(
        people_df.select("cyear", "person_key", *QUASI_IDENTIFIERS, "salary_band"),
        "people",
    )
    suppressed_df = suppress_quasi_identifiers(
        pseudonymized_df, ["cyear"], QUASI_IDENTIFIERS, k
    )

    # Repartition and sort by pseudonym, because the existing row order would leak the order of the person IDs.
    is_released = col("traits_shown") > 0
    released_df = suppressed_df.filter(is_released).orderBy("cyear", "person_key")
    stored_df = YearlyTable(
        spark, f"{folder}/research_release", _RELEASE_LAYOUT
    ).replace_all(released_df)
    count_exprs = count_if(is_released).alias("released_rows"), count_if(
        ~is_released
    ).alias("withheld_rows")
    write_report(
        suppressed_df.groupBy("cyear").agg(*count_exprs), f"{folder}/withheld_rows"
    )
    return stored_df
