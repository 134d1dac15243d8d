"""Allocation of a funding line's FTE to funding sources."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    day,
    greatest,
    last_day,
    least,
    lit,
    when,
)

from musterbook import codes
from musterbook.functions.dates import days_inclusive
from musterbook.functions.logic import first_match, recode, recode_prefix
from musterbook.functions.measures import FTE_TYPE, MONEY_TYPE, percent_to_fraction

SOURCE_COLUMNS = ("fte_gf", "fte_erf", "fte_des", "fte_aux", "fte_oth")


def fund_type() -> Column:
    """Derive the published fund type from the fund's prefix."""
    return recode_prefix("fund", codes.FUND_TYPES, codes.OTHER_FUND_TYPE)


def funded_fte() -> Column:
    """Multiply the fund's share of the appointment by the appointment's fraction of full time."""
    return (percent_to_fraction("wt_pct") * percent_to_fraction("capc_util_lvl")).cast(
        FTE_TYPE
    )


def general_fund_fte() -> Column:
    """Return the portion of ``fte_funding_derived`` allocated to the general fund."""
    is_staff_on_shared_fund = (
        col("employee_category") == codes.SUPPORT_STAFF
    ) & _is_shared_fund()
    is_general_fund = col("fund_grp_cd") == codes.GENERAL_FUND_GROUP
    cases = [
        (is_staff_on_shared_fund, _shared_general_fte()),
        (is_general_fund, col("fte_funding_derived")),
    ]
    return first_match(cases, 0).cast(FTE_TYPE)


def fte_by_source() -> dict[str, Column]:
    """Return a staff funding line's total FTE and its breakdown across ``SOURCE_COLUMNS``.

    The shared fund is split between two sources. Unmapped funds are not allocated to any
    source, so the source columns may sum to less than the total.
    """
    fte = col("fte_funding_derived")
    source = recode_prefix("fund", codes.FUND_SOURCES)
    is_shared = _is_shared_fund()
    general_fte = _shared_general_fte()
    shared_split = {"fte_gf": general_fte, "fte_aux": fte - general_fte}
    return {"fte_total": fte} | {
        name: first_match(
            [(is_shared, shared_split.get(name, 0)), (source == name, fte)], 0
        ).cast(FTE_TYPE)
        for name in SOURCE_COLUMNS
    }


def _is_shared_fund() -> Column:
    return col("fund") == codes.SHARED_FUND


def _shared_general_fte() -> Column:
    share = recode(
        "org_cd",
        codes.SHARED_FUND_GENERAL_SHARE_BY_ORG,
        codes.SHARED_FUND_GENERAL_SHARE,
    )
    return col("fte_funding_derived") * share


def amount_days(month_start: Column) -> Column:
    """Multiply a cost row's monthly amount by its effective days in the month; null if there is no overlap."""
    days = days_inclusive(
        greatest("start_date", month_start), least("end_date", last_day(month_start))
    )
    return when(days > 0, col("pymt_wage_typ_amt") * days.cast("decimal(2,0)"))


def monthly_charge(summed_amount_days: Column, month_start: Column) -> Column:
    """Convert a sum of ``amount_days`` to a prorated monthly charge, rounded once to cents; null becomes 0."""
    return (coalesce(summed_amount_days, lit(0)) / day(last_day(month_start))).cast(
        MONEY_TYPE
    )
