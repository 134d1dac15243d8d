"""Schemas of the published tables."""

from musterbook.functions.demographics import DEMOGRAPHIC_COLUMNS
from musterbook.functions.funds import SOURCE_COLUMNS
from musterbook.functions.measures import FTE_TYPE, MONEY_TYPE, PERCENT_TYPE
from musterbook.sources.layout import Layout, select_layout, text, columns_of_type
from musterbook.sources.schemas import AUDIT_COLUMNS, SOURCE_LAYOUTS, VALIDITY_COLUMNS


def _attribute_columns(table: str, *extra_exclusions: str) -> dict[str, str]:
    """Return a source table's schema without its key, year, validity dates and ``extra_exclusions``."""
    layout = SOURCE_LAYOUTS[table]
    key_column = next(iter(layout))
    excluded_columns = {
        key_column,
        "cyear",
        *VALIDITY_COLUMNS.get(table, ()),
        *extra_exclusions,
    }
    return select_layout(
        layout, (name for name in layout if name not in excluded_columns)
    )


ASSIGNMENT_ATTRIBUTES = _attribute_columns("primary_assignment", *AUDIT_COLUMNS)
SERVICE_ATTRIBUTES = _attribute_columns("crosswalk", "pers_id")
JOB_ATTRIBUTES = _attribute_columns("job_catalog")
PAY_ATTRIBUTES = _attribute_columns("base_pay", "src_stype")
PERSON_ATTRIBUTES = _attribute_columns("person")

PLACEMENT = text("org_full_name", "mau_code", "mau_name", "dept_code", "dept_name")
ROLES = ("owner_org", "tenure_org", "also_reports_to_org", "payer_org")
ACADEMIC_FTE_MEASURES = tuple(
    f"{prefix}{measure}"
    for prefix in ("ga", "ts", "or", "onr", "cs", "fts")
    for measure in ("affte", "gffte")
)
STAFF_FTE_MEASURES = ("fyaffte", "fygffte", "fyngfte")

_POSITION_KEY = {"cyear": "int", "pers_id": "string", "pers_nbr": "bigint"}

POSITION_STAR = {
    **_POSITION_KEY,
    **columns_of_type("date", "start_date", "end_date"),
    **ASSIGNMENT_ATTRIBUTES,
    **SERVICE_ATTRIBUTES,
    **JOB_ATTRIBUTES,
    **PAY_ATTRIBUTES,
    **PERSON_ATTRIBUTES,
    **text("cert_cd", "degree", "emp_status_cd"),
    "new_hires_act": "int",
    **columns_of_type("date", "max_actn_dt", "max_active_date"),
    "ltd": "string",
}

_CLASSIFIED_POSITION = {
    **POSITION_STAR,
    **text("emp_cat_cd_1", "temp_on_call"),
    "cul": PERCENT_TYPE,
    "eeo_1": "string",
    **columns_of_type(
        "int", "new_hires", "fac_rnk", "derived_rnk_bc", "derived_rank_rev"
    ),
    "rank_name": "string",
    **PLACEMENT,
    "employee_category": "string",
    **text(*DEMOGRAPHIC_COLUMNS),
    "age": "double",
}

_FTE_BY_FUND_UNIT = {
    "cyear": "int",
    "person_id": "string",
    "personnel_number": "bigint",
    **text("cuc", "fund_group", "employee_category"),
    "fte_funding_derived": FTE_TYPE,
    **text("ncuc", "current_assignment"),
}


def _org_relation_layout(*fund_columns: str) -> Layout:
    return {
        **_POSITION_KEY,
        **text("org_cd", *ROLES, "payorg", *fund_columns),
        "wt_pct": PERCENT_TYPE,
        **text(
            "org_full_name",
            "org_type",
            "mau_code",
            "mau_name",
            "dept_code",
            "dept_name",
            "structure_type",
        ),
    }


LAYOUTS: dict[str, Layout] = {
    "person_position_job": {
        **_CLASSIFIED_POSITION,
        "fac_staff": "string",
        "pos_num": "bigint",
        "deterfac": "string",
        "fac_staf_pos_flag": "int",
        "ipeds_flag": "string",
    },
    "cost_fund_distribution": {
        "cyear": "int",
        "pers_nbr": "bigint",
        **text("org_cd_pay", "fund_grp_cd", "fund"),
        "wt_pct": PERCENT_TYPE,
        **columns_of_type(MONEY_TYPE, "pymt_wage_typ_amt", "sum_pymt_wage_typ_amt"),
        "weight_percent": "double",
        **text(
            "fund_typ",
            "org_full_name",
            "mau_code_pay",
            "mau_name",
            "dept_code_pay",
            "dept_name",
        ),
        **text("pers_id", "employee_category", "org_cd", "mau_code", "dept_code"),
        **select_layout(PAY_ATTRIBUTES, ["capc_util_lvl", "anl_sal"]),
        **columns_of_type(FTE_TYPE, "fte_funding_derived", "gffte"),
        "egrp": "string",
    },
    "academic_detail": {
        **text("zpid", "pers_id", "ncuc", "cuc", "fyear", "sem"),
        "cyear": "int",
        **text("ayear", "eid", "name", "type", "statc", "fullpart"),
        "empperc": PERCENT_TYPE,
        **text(
            "posmo",
            "eeo",
            "ethnic",
            "gender",
            "handicap",
            "citizen",
            "degree",
            "apptbas",
        ),
        "salary": "decimal(12,2)",
        "sal_fte": "double",
        "servmos": "decimal(7,2)",
        **text("rankpc", "rpname"),
        **columns_of_type(
            "date", "bdate", "cdate", "vdate", "tbdate", "tedate", "cedate"
        ),
        "age": "double",
        **columns_of_type(
            "int",
            "new_hires",
            "retire_elig",
            "fixterm_exp",
            *(f"ar{band}" for band in range(1, 9)),
        ),
        **text(*(f"ethnic{slot}" for slot in range(1, 6))),
        **columns_of_type(
            "int",
            "total",
            "tenure_system",
            "fixed_term_faculty",
            "continuing_staff",
            "fixed_term_staff",
        ),
        **columns_of_type("int", "ranked_faculty", "unranked_faculty"),
    },
    "nonacademic_fte_detail": {
        **text("ncuc", "cuc", "fyear", "sem"),
        "cyear": "int",
        **text("ayear", "employee_group", "occupation_code"),
        **columns_of_type(FTE_TYPE, "fte_total", *SOURCE_COLUMNS),
        **text(
            "zpid",
            "pers_id",
            "eid",
            "name",
            "title",
            "level_code",
            "fullpart",
            "time_code",
            "eeo_code",
        ),
        **text(
            "ethnic_code",
            *(f"ethnic_code{slot}" for slot in range(1, 6)),
            "gndr_flag",
            "ctzn_flag",
        ),
        "person_fte": FTE_TYPE,
        **text("account", "fund", "category", "type", "type_source"),
        "function": "int",
    },
    "academic_fte_by_fund_unit": {
        **_FTE_BY_FUND_UNIT,
        **columns_of_type(FTE_TYPE, *ACADEMIC_FTE_MEASURES),
    },
    "nonacademic_fte_by_fund_unit": {
        **_FTE_BY_FUND_UNIT,
        **columns_of_type(FTE_TYPE, *STAFF_FTE_MEASURES),
    },
    "employee_org_relation": _org_relation_layout("fund"),
    "all_employee_positions": {
        **_CLASSIFIED_POSITION,
        **text("active", "primasgndtfilter", "salaryflag"),
    },
    "all_employee_org_relation": _org_relation_layout("fund", "fund_grp_cd"),
    "employee_category_decode": {
        "cyear": "int",
        **text("emp_cat_cd", "emp_cat_code_1", "emp_cat_code_12", "emp_cat_code_3"),
        **text("emp_cat_code_name_1", "emp_cat_code_name_12", "emp_cat_code_name_3"),
    },
}

# ``LAYOUTS`` plus two optional position columns that are published only on request.
DETAILED_LAYOUTS: dict[str, Layout] = {
    **LAYOUTS,
    "person_position_job": {
        **LAYOUTS["person_position_job"],
        "emp_status_nm": "string",
        "derived_rank": "int",
    },
}


def person_id_column(table: str) -> str:
    """Return the name of the person ID column in a published table."""
    return "person_id" if "person_id" in LAYOUTS[table] else "pers_id"
