"""Tests for the anonymized research release. All secrets are dummy test values."""

import hmac

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from musterbook.operators.anonymity import suppress_quasi_identifiers, pseudonymize
from musterbook.publishing.release import QUASI_IDENTIFIERS, research_release
from musterbook.sql_definitions import build_sql_definition
from tests.support import assert_same_rows, run_sql, values


def reference_pseudonym(identifier: str, secret: bytes) -> str:
    return hmac.new(secret, identifier.encode(), "sha256").hexdigest()


@pytest.mark.parametrize("secret", [b"a short secret", bytes(range(200))])
def test_pseudonymize_matches_hmac_without_leaking_key_in_query_plan(
    spark, capsys, secret
):
    pseudonyms_df = spark.sql("VALUES ('007'), ('7'), ('Zoë'), (NULL) AS t(id)").select(
        "id", pseudonymize(spark, "id", secret)
    )
    assert dict(pseudonyms_df.collect()) == {
        None: None,
        **{name: reference_pseudonym(name, secret) for name in ("007", "7", "Zoë")},
    }
    pseudonyms_df.explain(extended=True)
    assert "3636" not in capsys.readouterr().out.replace("#3636", "")
    with pytest.raises(ValueError, match="secret"):
        pseudonymize(spark, "id", b"")


def test_suppression_regroups_only_rows_in_groups_below_k(spark):
    group_sizes = {
        (1, "a", "x"): 3,
        (1, "a", "y"): 2,
        (1, "b", "x"): 2,
        (1, "b", None): 1,
        (1, None, None): 3,
    }
    rows = [
        row
        for row, size in (group_sizes | {(2, "a", "y"): 2}).items()
        for _ in range(size)
    ]
    df = spark.createDataFrame(rows, "year int, first string, second string")
    assert values(
        suppress_quasi_identifiers(df, ["year"], ["first", "second"], k=3)
    ) == {
        (1, "a", "x", 2): 3,
        (1, None, None, 2): 3,
        (1, "b", None, 1): 3,
        (1, None, None, 0): 2,
        (2, None, None, 0): 2,
    }


def test_release_matches_reference_sql_and_excludes_identifiers(
    spark, scrambled, published, tmp_path
):
    released_df = research_release(spark, published, "a secret", str(tmp_path))
    reference_table = run_sql(build_sql_definition("released_people"), scrambled)
    person_keys = pa.array(
        reference_pseudonym(pers_id, b"a secret")
        for pers_id in reference_table["pers_id"].to_pylist()
    )
    assert_same_rows(
        released_df,
        reference_table.drop_columns("pers_id").append_column(
            "person_key", person_keys
        ),
    )
    assert len(values(released_df, "traits_shown")) >= 4
    assert (
        min(values(released_df, "cyear", "traits_shown", *QUASI_IDENTIFIERS).values())
        >= 5
    )

    reported_df = spark.read.parquet(f"{published}/person_position_job").filter(
        "ipeds_flag = 'Y'"
    )
    withheld_by_year = values(
        reported_df.select("cyear", "pers_id").distinct(), "cyear"
    ) - values(released_df, "cyear")
    assert withheld_by_year
    withheld_report_df = spark.read.parquet(f"{tmp_path}/withheld_rows").filter(
        "withheld_rows > 0"
    )
    assert (
        dict(withheld_report_df.select("cyear", "withheld_rows").collect())
        == withheld_by_year
    )
    for file in tmp_path.glob("research_release/*/*.parquet"):
        stored_keys = pq.ParquetFile(file).read()["person_key"].to_pylist()
        assert stored_keys == sorted(stored_keys)
