"""Build the academic detail table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from musterbook import codes
from musterbook.functions import academic
from musterbook.functions.appointments import unit_codes
from musterbook.functions.dates import fiscal_year_label, nullify_sentinel_date
from musterbook.rules import Rules

# Maps each aliased output column to its source position column.
_SOURCE_COLUMNS = {
    "eid": "ssn",
    "eeo": "eeo_1",
    "salary": "anl_sal",
    "servmos": "acum_fte_svc_mths",
    "rpname": "rank_name",
    "bdate": "birth_date",
    "cdate": "cont_svc_date",
    "cedate": "tenure_cont_sys_entr_date",
}

# Position columns used to filter academic rows, and those required by ``build_academic_table``.
ACADEMIC_FILTER_INPUTS = (
    "emp_cat_cd_1",
    "anl_sal",
    "ltd",
    "emp_sgrp_cd",
    "asgn_typ_cd",
)
ACADEMIC_INPUTS = (
    *ACADEMIC_FILTER_INPUTS,
    *_SOURCE_COLUMNS.values(),
    "cyear",
    "pers_id",
    "zpid",
    "name",
    "age",
    "gender",
    "citizen",
    "ethnic",
    "ethnic1",
    "ethnic2",
    "ethnic3",
    "ethnic4",
    "ethnic5",
    "degree",
    "new_hires",
    "vstd_date",
    "mau_code",
    "dept_code",
    "start_date",
    "end_date",
    "prim_asgn_end_date",
    "cul",
    "job_ttl",
    "emp_cat_cd",
    "status_cd",
    "derived_rank_rev",
    "employee_category",
)


def build_academic_table(positions: DataFrame, rules: Rules) -> DataFrame:
    """Filter to paid academic positions and add the academic detail columns."""
    classified_df = positions.filter(academic.is_paid_academic(rules)).withColumn(
        "statc", academic.appointment_class()
    )
    vesting_date = nullify_sentinel_date("vstd_date", codes.NO_VESTING_MIN_YEAR)
    return classified_df.withColumns(
        {
            **academic.appointment_terms(),
            **academic.outlook_flags(rules),
            **academic.category_flags(),
            **unit_codes("mau_code", "dept_code"),
            **{name: col(source) for name, source in _SOURCE_COLUMNS.items()},
            **dict.fromkeys(["sem", "ayear", "handicap"], lit(None).cast("string")),
            "rankpc": academic.rank_pay_code(col("statc"), rules),
            "vdate": vesting_date if rules.far_vesting_is_none else col("vstd_date"),
            "fyear": fiscal_year_label(),
            "type": lit("4"),
        }
    )
