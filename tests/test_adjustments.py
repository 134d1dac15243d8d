"""Test retroactive fund adjustments against hand-calculated results."""

from datetime import date
from decimal import Decimal

from musterbook.history.adjustments import retroactive_fund_adjustments
from tests.support import Warehouse, values


def test_late_entries_and_corrections_produce_adjustments_per_fund_and_month(
    spark, tmp_path
):
    warehouse = Warehouse()

    def add_charge(cyear, pers_nbr, fund, amount, start="09-01", end="12-31", **fields):
        dates = {"start_date": f"2018-{start}", "end_date": f"2018-{end}"}
        warehouse.charge(
            pers_nbr, fund, cyear=cyear, pymt_wage_typ_amt=amount, **dates, **fields
        )

    add_charge(2018, 1, "A", 300)
    add_charge(2019, 1, "A", 300, end="09-10")
    add_charge(2019, 1, None, 300, start="09-11")
    for _ in range(
        3
    ):  # Rounding happens after summing, so three half-cents give two cents, not three.
        add_charge(2019, 2, "A", "0.15", start="09-30")
    add_charge(2018, 3, "A", 280, "02-01", "02-01")
    add_charge(2018, 4, "A", 100)
    add_charge(2019, 4, "a", 90)
    for cyear in (2018, 2019):
        add_charge(cyear, 5, "A", 100)
    add_charge(2019, 6, "A", 100, start="10-01")
    add_charge(2019, 7, "A", 100, lbr_dstr_tbl_typ="PLAN")
    add_charge(2019, 8, "A", 100, "09-20", "09-10")
    warehouse.charge(9, "A", cyear=2016, pymt_wage_typ_amt=100)

    september = date(2018, 9, 1)
    assert set(
        values(retroactive_fund_adjustments(spark, warehouse.write(tmp_path)))
    ) == {
        (2018, 1, "A", september, 300, 100, -200, "transfer"),
        (2018, 1, None, september, 0, 200, 200, "transfer"),
        (2018, 2, "A", september, 0, Decimal("0.02"), Decimal("0.02"), "charge"),
        (2018, 3, "A", date(2018, 2, 1), 10, 0, -10, "credit"),
        (2018, 4, "A", september, 100, 0, -100, "mixed"),
        (2018, 4, "a", september, 0, 90, 90, "mixed"),
    }
