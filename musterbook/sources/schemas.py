"""Schemas of the twelve source tables. Each table is a union of yearly extracts, identified by ``cyear``."""

import re

from musterbook.sources.layout import Layout, text, columns_of_type

APPOINTMENT_KEY = ("cyear", "pers_nbr")
PERSON_KEY = ("cyear", "pers_id")

_APPOINTMENT_KEY_LAYOUT = {"pers_nbr": "bigint", "cyear": "int"}
_PERSON_KEY_LAYOUT = {"pers_id": "string", "cyear": "int"}
_VALIDITY_LAYOUT = columns_of_type("date", "start_date", "end_date")
_PAY_VALIDITY_LAYOUT = columns_of_type(
    "date", "base_pay_start_date", "base_pay_end_date"
)

AUDIT_COLUMNS = {
    **text("curr_ind", "src_last_updated_by"),
    "src_last_update_date": "timestamp_ntz",
    "created_by": "string",
    "create_date": "timestamp_ntz",
    "last_updated_by": "string",
    "last_update_date": "timestamp_ntz",
}

SOURCE_LAYOUTS: dict[str, Layout] = {
    "primary_assignment": {
        **_APPOINTMENT_KEY_LAYOUT,
        **_VALIDITY_LAYOUT,
        "job_cd": "string",
        "pos_nbr": "bigint",
        **text("pos_ttl", "org_cd", "emp_grp_cd", "emp_sgrp_cd", "asgn_typ_cd"),
        "prim_asgn_end_date": "date",
        **AUDIT_COLUMNS,
    },
    "crosswalk": {
        **_APPOINTMENT_KEY_LAYOUT,
        "pers_id": "string",
        **columns_of_type("date", "cont_svc_date", "vstd_date"),
        "acum_fte_svc_mths": "decimal(7,2)",
    },
    "job_catalog": {
        "job_cd": "string",
        "cyear": "int",
        **_VALIDITY_LAYOUT,
        **text("job_ttl", "eeo_cd", "eeo_nm", "emp_cat_cd", "emp_cat_nm", "fac_rnk_cd"),
    },
    "base_pay": {
        **_APPOINTMENT_KEY_LAYOUT,
        **_PAY_VALIDITY_LAYOUT,
        **text("src_stype", "pay_scale_typ_cd", "pay_scale_grp_cd", "pay_scale_lvl_cd"),
        "capc_util_lvl": "decimal(5,2)",
        "anl_sal": "decimal(12,2)",
        "hrly_rate": "decimal(7,2)",
    },
    "person": {
        **_PERSON_KEY_LAYOUT,
        **_VALIDITY_LAYOUT,
        **text("ssn", "zpid", "fst_nm", "mid_nm", "lst_nm"),
        "birth_date": "date",
        **text(
            "gndr_cd", "ethnc_cd", *(f"racial_cat_cd_{slot}" for slot in range(1, 6))
        ),
        **text("res_status_cd", "status_cd", "tenure_cont_grant_dept"),
        **columns_of_type(
            "date", "tenure_cont_sys_entr_date", "tenure_cont_status_grant_date"
        ),
    },
    "personnel_action": {
        **_APPOINTMENT_KEY_LAYOUT,
        **_VALIDITY_LAYOUT,
        **text("actn_typ_cd", "emp_status_cd", "emp_status_nm", "cust_status_cd"),
        "entered_at": "timestamp_ntz",
        "remark": "string",
    },
    "education": {**_PERSON_KEY_LAYOUT, "cert_cd": "string", "cert_date": "date"},
    "fas_assignment": {
        **_APPOINTMENT_KEY_LAYOUT,
        **_VALIDITY_LAYOUT,
        **text(*(f"prim_asgn_also_rpt_to_{slot}" for slot in range(1, 4))),
        **text(
            *(
                f"{prefix}_{slot}"
                for slot in range(2, 6)
                for prefix in (
                    "fas_rnk_cd",
                    "fas_asgn_nm",
                    "asgn_typ_cd",
                    "asgn_org_cd",
                )
            )
        ),
        **text("jnt_org_cd_1", "jnt_org_cd_2", "jnt_org_cd_10"),
    },
    "org_level": {
        "org_code": "string",
        "cyear": "int",
        **text(
            "structure_type",
            "org_full_name",
            "org_type",
            "mau_code",
            "mau_name",
            "dept_code",
            "dept_name",
        ),
    },
    "org_master": {
        "org_code": "string",
        "cyear": "int",
        **text(
            "org_ref_code", "org_full_name", "org_type", "struct_type", "mau", "dept"
        ),
        **text("parent_org_code", "tenure_org_flag"),
    },
    "cost_distribution": {
        **_APPOINTMENT_KEY_LAYOUT,
        **_VALIDITY_LAYOUT,
        **text("fund", "lbr_dstr_tbl_typ"),
        "wt_pct": "decimal(5,2)",
        "pymt_wage_typ_amt": "decimal(12,2)",
    },
    "fund_master": {
        "fund": "string",
        "cyear": "int",
        **_VALIDITY_LAYOUT,
        **text("org_cd", "acct_pub_nm", "fund_grp_cd"),
    },
}

# The inclusive start and end date columns of each effective-dated table.
VALIDITY_COLUMNS: dict[str, tuple[str, ...]] = {
    table: tuple(validity_layout)
    for table, layout in SOURCE_LAYOUTS.items()
    for validity_layout in (_VALIDITY_LAYOUT, _PAY_VALIDITY_LAYOUT)
    if validity_layout.keys() <= layout.keys()
}

# Tables whose rows each belong to one appointment, and tables copied from the org system.
APPOINTMENT_TABLES = tuple(
    table for table, layout in SOURCE_LAYOUTS.items() if "pers_nbr" in layout
)
ORG_TABLES = ("org_level", "org_master")

# Columns an extract may omit. Titles are the fallback for the rank code, and no published table depends on the others.
OPTIONAL_COLUMNS = (
    "fac_rnk_cd",
    *AUDIT_COLUMNS,
    "emp_status_nm",
    "entered_at",
    "remark",
    "cert_date",
    "acct_pub_nm",
    "parent_org_code",
)

# Tables whose schema evolves as the warehouse adds numbered columns.
VARIABLE_WIDTH_TABLES = ("fas_assignment",)


def is_numbered_column(table: str, column: str) -> bool:
    """Return whether this is a numbered column of a variable-width table. These columns vary between extracts."""
    return (
        table in VARIABLE_WIDTH_TABLES and re.fullmatch(r"\w+_\d+", column) is not None
    )


def get_required_columns(table: str) -> list[str]:
    """Return the columns required in every extract of a table."""
    return [
        name
        for name in SOURCE_LAYOUTS[table]
        if name not in OPTIONAL_COLUMNS and not is_numbered_column(table, name)
    ]
