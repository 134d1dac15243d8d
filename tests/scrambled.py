"""Generate small random extracts dominated by edge cases. All values are synthetic, and many are deliberately invalid.

Low-cardinality keys and values make ties, duplicates, overlaps, nulls and boundary dates common.
"""

import random
from datetime import date, timedelta

from musterbook.sources.schemas import SOURCE_LAYOUTS, VALIDITY_COLUMNS
from tests.support import OPEN_END_DATE, Warehouse

YEARS = (2011, 2012, 2013, 2015, 2016)

_ORGS = ["10070386", "O1", "O2", "O3", "O4", "O5", "O6", "O7", "O8"]
_FUNDS = [
    "MSXC023271",
    "MSG1",
    "MSG2",
    "MSR1",
    "MSD1",
    "MSDC1",
    "MSX1",
    "MSA1",
    "MSL1",
    "MSP1",
    "ZZ1",
    "msg1",
]
_JOBS = ["20001600", "20001601", *(f"J{i}" for i in range(150))]
_PEOPLE = [f"{i:04d}" for i in range(300)]
_APPOINTMENTS = [*range(1, 700), 2**31, -(2**31) - 1]
_TITLES = [
    "Professor",
    "Assistant Professor",
    "ASSOCIATE PROFESSOR",
    "assistant instructor",
    "INSTRUCTOR",
    "PROFESSOR",
    "PROFESSORIAL AIDE",
    "ASSISTANT PROFESSOR",
    "Clinical Prof",
    "Prof\n",
    "Prof, Music",
    "PROF-HP",
    "LECTURER",
    "Postdoctoral Fellow",
    "Specialist - Advisor",
    "Specialist - Curriculum",
    "Specialist - Outreach",
    "Specialist - Research",
    "Specialist - Teacher",
    "Head Coach",
    "Athletic Trainer",
    "Lecturer",
    "Intern-Vet",
    "Resident-Med",
    "Scholar-Visiting",
    "Assistant Instructor",
    "Research Associate",
    "Clerk",
    "",
]
_TEXTS = [
    "Ana",
    " Bo\t",
    "\xa0Zoë\N{EM SPACE}",
    "",
    'a "b", c\\',
    "two\r\nlines\n",
    "\\N",
    "#1",
    "𝒳" * 255,
    "x" * 256,
]
_RANK_CODES = [
    "FR01",
    "FR02",
    "FR03",
    "FR04",
    "FR00",
    "FR07",
    "FR",
    "FR0X",
    None,
    None,
    None,
    None,
]

# Candidate values, keyed by column name without its numeric suffix.
_VALUES_BY_COLUMN = {
    "pers_id": _PEOPLE,
    "job_cd": [*_JOBS, "unknown"],
    "fund": [*_FUNDS, "MSXC023271", "MSG1 "],
    "pos_nbr": [99999999, 1, 2, 2**31],
    "ssn": [f"TX{i}" for i in range(9000)],
    "emp_grp_cd": ["1"] * 9 + ["5"],
    "emp_sgrp_cd": ["AN", "AO", "AP", "AQ", "AR", "ZZ", "AN", "AP", "AC", "AW", "AT"],
    "asgn_typ_cd": ["1", "1", "5", "4", "A"],
    "emp_cat_cd": [
        "FFF",
        "FFT",
        "FMM",
        "FXE",
        "FHF",
        "FLF",
        "FLC",
        "FEF",
        "FNF",
        "FSF",
        "FRF",
        "SZ",
        "SP",
        "S",
        "SCX",
        "SS",
        "G",
        "T0",
        "fff",
        "",
    ],
    "status_cd": [
        "TENR",
        "TENR",
        "TPRO",
        "CLIB",
        "CPEX",
        "CNSC",
        "CSPC",
        "COTR",
        "FIXE",
        "fixe",
        None,
        None,
        None,
    ],
    "src_stype": ["0"] * 9 + ["1"],
    "pay_scale_lvl_cd": ["7", "7", "7", "07", None],
    "capc_util_lvl": ["100", "100", "100", "100", "90", "33.33", "0"],
    "anl_sal": ["50000", "50001", "61234.57", "80000", "120000", "0.01", "0", "-5"],
    "wt_pct": ["100", "50", "50", "33.33", "0", "-20", "100.01"],
    "pymt_wage_typ_amt": [
        "1000",
        "-1000",
        "0.15",
        "-0.45",
        "0",
        "4321.99",
        "9999999999.99",
    ],
    "lbr_dstr_tbl_typ": ["DIST"] * 9 + ["PLAN"],
    "fund_grp_cd": ["GF", "GF", "RF", "gf"],
    "actn_typ_cd": ["ZA", "ZP", "ZQ", "ZR"],
    "emp_status_cd": ["3", "3", "3", "3", "1", "1", "0"],
    "cust_status_cd": ["6", "8", "2"],
    "cert_cd": ["07", "7", "65", "82", "99", "XX"],
    "gndr_cd": ["1", "2", "9"],
    "ethnc_cd": ["E1", "E2"],
    "racial_cat_cd": ["R1", "R2", "R3", "R4", "R5", "R9", None],
    "res_status_cd": ["C", "N", "S", "T", "A", "?"],
    "structure_type": ["HR", "RTHR", "FIN"],
    "struct_type": ["HR", "HR", "FIN"],
    "org_type": ["MAU", "DP", "SU"],
    "tenure_org_flag": ["Y", "N"],
    **dict.fromkeys(["job_ttl", "fas_asgn_nm"], _TITLES),
    **dict.fromkeys(["fac_rnk_cd", "fas_rnk_cd"], _RANK_CODES),
    **dict.fromkeys(
        ["mau_code", "dept_code", "mau", "dept", "org_ref_code"], ["1", "11", "2"]
    ),
    **dict.fromkeys(
        ["org_cd", "tenure_cont_grant_dept", "parent_org_code"], [*_ORGS, "unknown"]
    ),
    **dict.fromkeys(
        ["prim_asgn_also_rpt_to", "asgn_org_cd", "jnt_org_cd"],
        [*_ORGS, "", *[None] * 30],
    ),
}
_VALUES_BY_TYPE = {"string": _TEXTS, "decimal(7,2)": ["0", "12.50"]}

# Each table's keys, and the possible row counts per key and year.
_ROW_SPECS = {
    "primary_assignment": (_APPOINTMENTS, [0, 1, 1, 1, 2, 3]),
    "crosswalk": (_APPOINTMENTS, [0, *[1] * 10, 2]),
    "base_pay": (_APPOINTMENTS, [0, 1, 1, 1, 2, 3]),
    "personnel_action": (_APPOINTMENTS, [0, 1, 2, 2, 3, 4]),
    "fas_assignment": (_APPOINTMENTS, [0, 0, 0, 1, 2]),
    "cost_distribution": (_APPOINTMENTS, [0, 1, 2, 3, 4]),
    "person": (_PEOPLE, [0, 1, 1, 1, 2]),
    "education": (_PEOPLE, [0, 1, 2]),
    "job_catalog": (_JOBS, [1, 1, 1, 2]),
    "fund_master": (_FUNDS, [1, 1, 2, 3]),
    "org_level": (_ORGS, [0, 1, 2, 3]),
    "org_master": (_ORGS, [0, 1, 1, 2]),
}


def make_random_warehouse(seed: int) -> Warehouse:
    """Generate random extracts for ``YEARS``. The first year has no rank codes."""
    rng, warehouse = random.Random(seed), Warehouse()
    for table, (keys, row_counts) in _ROW_SPECS.items():
        for year in YEARS:
            for key in keys:
                for _ in range(rng.choice(row_counts)):
                    row = _random_row(rng, table, year, key)
                    for _ in range(2 if rng.random() < 0.03 else 1):
                        warehouse.add(table, **row)
    return warehouse


def _random_row(rng: random.Random, table: str, year: int, key) -> dict:
    layout = SOURCE_LAYOUTS[table]
    row = {
        column: _random_value(rng, column, data_type, year)
        for column, data_type in layout.items()
    }
    row |= {next(iter(layout)): key, "cyear": year}
    if table in VALIDITY_COLUMNS:
        start_col, end_col = VALIDITY_COLUMNS[table]
        row[start_col] = (
            date(2009, 1, 1) if rng.random() < 0.5 else _random_boundary_date(rng, year)
        )
        row[end_col] = (
            OPEN_END_DATE if rng.random() < 0.7 else _random_boundary_date(rng, year)
        )
    if table == "crosswalk" and rng.random() < 0.95:
        row["pers_id"] = _PEOPLE[key % len(_PEOPLE)]
    elif table == "crosswalk" and rng.random() < 0.5:
        row["pers_id"] = None
    if row.get("entered_at"):
        row["entered_at"] = (
            f"{row['start_date'] + timedelta(rng.choice([-1, 30, 31, 400]))} 23:59:59"
        )
    return row


def _random_value(rng: random.Random, column: str, data_type: str, year: int):
    if rng.random() < 0.04 or ("_rnk_cd" in column and year == YEARS[0]):
        return None
    if column == "birth_date":
        return date(year - rng.choice(range(30, 71, 5)), 7, 1) + timedelta(
            rng.choice([-1, 0, 1, 180])
        )
    if data_type == "date":
        return rng.choice(
            [
                date(1900, 1, 1),
                date(1900, 1, 1),
                OPEN_END_DATE,
                date(2900, 1, 1),
                _random_boundary_date(rng, year),
            ]
        )
    if data_type == "timestamp_ntz":
        return f"{year}-01-0{rng.choice([1, 2])} 12:00:00"
    return rng.choice(
        _VALUES_BY_COLUMN.get(column.rstrip("_0123456789"))
        or _VALUES_BY_TYPE.get(data_type, [None])
    )


def _random_boundary_date(rng: random.Random, year: int) -> date:
    """Return a random date within one day of a cutoff used by a business rule."""
    month, year_offset = rng.choice(
        [(7, -1), (10, -1), (3, 0), (7, 0), (8, 0), (10, 0), (11, 0), (7, 1)]
    )
    return date(year + year_offset, month, 1) + timedelta(rng.choice([-1, 0, 1]))
