"""Fund allocation per appointment and the FTE tables derived from it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, substring, when

from musterbook import codes
from musterbook.functions.appointments import is_regular, is_salaried, unit_codes
from musterbook.functions.dates import fiscal_year_label
from musterbook.functions.funds import (
    fte_by_source,
    fund_type,
    funded_fte,
    general_fund_fte,
)
from musterbook.functions.logic import recode
from musterbook.functions.measures import (
    FTE_TYPE,
    MONEY_TYPE,
    PERCENT_TYPE,
    percent_to_fraction,
    safe_divide,
    total,
)
from musterbook.operators.joins import (
    should_repartition_by_key,
    lookup_join,
    splittable_join,
)
from musterbook.operators.reshape import pivot_measures
from musterbook.operators.selection import union_all
from musterbook.plans.hierarchy import with_placement
from musterbook.rules import Rules
from musterbook.sources.extracts import (
    Extracts,
    filter_base_salaries,
    filter_booked_costs,
)
from musterbook.sources.schemas import APPOINTMENT_KEY

STAFF_FULL_TIME_PERCENT = 90

# Maps staff detail columns to the position columns they are copied from.
_STAFF_DETAIL_SOURCES = {
    "eid": "ssn",
    "title": "job_ttl",
    "level_code": "pay_scale_lvl_cd",
    "eeo_code": "eeo_1",
    "ethnic_code": "ethnic",
    **{f"ethnic_code{slot}": f"ethnic{slot}" for slot in range(1, 6)},
    "gndr_flag": "gender",
    "ctzn_flag": "citizen",
}

# Constant columns retained for compatibility with the published schema.
_STAFF_DETAIL_CONSTANTS = {"occupation_code": "0", "function": 4}

# Position columns required by ``build_funded_positions`` and ``build_staff_detail``.
FUNDING_INPUTS = (
    *APPOINTMENT_KEY,
    "pers_id",
    "employee_category",
    "org_cd",
    "mau_code",
    "dept_code",
    "capc_util_lvl",
    "anl_sal",
    "ltd",
    "temp_on_call",
)
STAFF_DETAIL_INPUTS = (
    *FUNDING_INPUTS,
    "emp_cat_cd",
    "zpid",
    "name",
    "cul",
    *_STAFF_DETAIL_SOURCES.values(),
)


def appointment_fund_shares(extracts: Extracts) -> DataFrame:
    """Return the booked percent, amount and share of total pay per appointment, paying org and fund.

    A cost line counts once for each effective fund row and base pay row. Those rows are aggregated
    to counts and applied as multipliers, so duplicates never inflate the shuffle. An appointment
    then has at most one row per fund master entry, which bounds the window partition size.
    """
    return union_all(map(_compute_fund_shares, extracts.parts()))


def _compute_fund_shares(extracts: Extracts) -> DataFrame:
    measures = {"wt_pct": PERCENT_TYPE, "pymt_wage_typ_amt": MONEY_TYPE}
    costs = filter_booked_costs(extracts.snapshot("cost_distribution")).select(
        *APPOINTMENT_KEY, "fund", *measures
    )
    if not extracts.is_bucketed and should_repartition_by_key(costs, APPOINTMENT_KEY):
        costs = costs.repartition(*APPOINTMENT_KEY)
    cost_totals = costs.groupBy(*APPOINTMENT_KEY, "fund").agg(
        *(total(name, data_type).alias(name) for name, data_type in measures.items())
    )
    fund_counts = (
        extracts.snapshot("fund_master")
        .dropna(subset=["org_cd", "fund_grp_cd"])
        .groupBy("cyear", "fund", col("org_cd").alias("org_cd_pay"), "fund_grp_cd")
        .agg(count("*").alias("fund_rows"))
    )
    pay_counts = (
        filter_base_salaries(extracts.snapshot("base_pay"))
        .groupBy(*APPOINTMENT_KEY)
        .agg(count("*").alias("pay_rows"))
    )
    multiplier = col("fund_rows") * col("pay_rows")
    appointment_pay = F.sum("pymt_wage_typ_amt").over(
        Window.partitionBy(*APPOINTMENT_KEY)
    )
    return (
        lookup_join(cost_totals, fund_counts, ["cyear", "fund"], "inner")
        .join(pay_counts, list(APPOINTMENT_KEY))
        .select(
            *APPOINTMENT_KEY,
            "org_cd_pay",
            "fund_grp_cd",
            "fund",
            *(
                (col(name) * multiplier).cast(data_type).alias(name)
                for name, data_type in measures.items()
            ),
        )
        .withColumn("sum_pymt_wage_typ_amt", appointment_pay.cast(MONEY_TYPE))
        .withColumns(_derived_share_columns())
    )


def _derived_share_columns() -> dict[str, Column]:
    """Return the derived fund share columns, which can be recomputed instead of shuffled."""
    return {
        "weight_percent": safe_divide(
            100 * col("pymt_wage_typ_amt"), "sum_pymt_wage_typ_amt"
        ),
        "fund_typ": fund_type(),
    }


def build_funded_positions(
    fund_shares: DataFrame, positions: DataFrame, hierarchy: DataFrame, rules: Rules
) -> DataFrame:
    """Join salaried positions to their fund shares and add the paying unit and FTE, keeping the position columns."""
    eligible_positions = positions.filter(
        is_salaried() & is_regular() if rules.fund_regular_only else is_salaried()
    )
    paying_units = hierarchy.withColumnsRenamed(
        {"mau_code": "mau_code_pay", "dept_code": "dept_code_pay"}
    )
    unit_columns = [
        "org_full_name",
        "mau_code_pay",
        "mau_name",
        "dept_code_pay",
        "dept_name",
    ]
    derived_columns = _derived_share_columns()
    funding_lines = splittable_join(
        eligible_positions, fund_shares.drop(*derived_columns), APPOINTMENT_KEY
    ).withColumns(derived_columns)
    return (
        with_placement(funding_lines, paying_units, "org_cd_pay", unit_columns)
        .withColumn("fte_funding_derived", funded_fte())
        .withColumns(
            {
                "gffte": general_fund_fte(),
                "egrp": recode("employee_category", codes.FTE_COLUMN_PREFIXES),
            }
        )
    )


def is_support_staff() -> Column:
    """Return a predicate for support staff rows, which belong in the non-academic tables."""
    return col("employee_category") == codes.SUPPORT_STAFF


def build_staff_detail(funding: DataFrame, rules: Rules) -> DataFrame:
    """Filter funding lines to support staff and add the non-academic FTE detail columns."""
    category = col("emp_cat_cd")
    if rules.staff_group_by_unit_letter:
        employee_group = substring(category, 2, 1)
    else:
        employee_group = recode(
            category, codes.STAFF_GROUP_EXCEPTIONS, substring(category, -1, 1)
        )
    full_part_code = when(col("cul") >= STAFF_FULL_TIME_PERCENT, "1").otherwise("2")
    null_string = lit(None).cast("string")
    return funding.filter(is_support_staff()).withColumns(
        {
            **fte_by_source(),
            **unit_codes("mau_code_pay", "dept_code_pay"),
            **{name: col(source) for name, source in _STAFF_DETAIL_SOURCES.items()},
            **{name: lit(value) for name, value in _STAFF_DETAIL_CONSTANTS.items()},
            **dict.fromkeys(
                ["sem", "ayear", "category", "type", "type_source"], null_string
            ),
            "fyear": fiscal_year_label(),
            "employee_group": employee_group,
            "fullpart": full_part_code,
            "time_code": concat(full_part_code, lit("2")),
            "person_fte": percent_to_fraction("cul"),
            "account": col("fund"),
            "fund": col("fund_typ"),
        }
    )


def fte_by_fund_unit(funding: DataFrame, keep_incomplete: bool = False) -> DataFrame:
    """Aggregate FTE by appointment, paying unit and fund group, pivoted by employee group.

    Column names combine the group prefix with ``affte`` (all funds), ``gffte`` (general fund) or
    ``ngfte`` (non-general funds); prefix ``onr`` totals continuing and fixed-term staff. A line's FTE is part
    of the grouping key, so only funds with equal FTE are merged into one row. Lines with a null person, unit
    or FTE are dropped, as in the published tables, unless ``keep_incomplete`` is set.
    """
    group_keys = [
        "cyear",
        "person_id",
        "personnel_number",
        "cuc",
        "fund_group",
        "employee_category",
        "fte_funding_derived",
    ]
    funding_lines = funding.withColumns(
        unit_codes("mau_code_pay", "dept_code_pay")
    ).withColumnsRenamed(
        {
            "pers_id": "person_id",
            "pers_nbr": "personnel_number",
            "fund_grp_cd": "fund_group",
        }
    )
    measures = ["affte", "gffte", "ngfte"]
    total_fte = total("fte_funding_derived", FTE_TYPE)
    general_fte = total("gffte", FTE_TYPE)
    return (
        (funding_lines if keep_incomplete else funding_lines.dropna(subset=group_keys))
        .groupBy(*group_keys, "ncuc", "egrp")
        .agg(
            total_fte.alias("affte"),
            general_fte.alias("gffte"),
            (total_fte - general_fte).alias("ngfte"),
        )
        .withColumns(
            pivot_measures("egrp", codes.FTE_COLUMN_PREFIXES.values(), measures)
        )
        .withColumns(
            {
                f"onr{measure}": col(f"cs{measure}") + col(f"fts{measure}")
                for measure in measures
            }
        )
        .withColumn("current_assignment", lit("Y"))
    )
