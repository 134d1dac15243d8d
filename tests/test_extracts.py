"""Tests for snapshot row group pruning, columns missing from individual years, and bucketed extracts."""

import re
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from musterbook.history.changes import extract_change_feed
from musterbook.plans.census import Census
from musterbook.plans.records import build_appointment_records
from musterbook.plans.steps import position_star
from musterbook.publishing.intake import bucket_extracts
from musterbook.publishing.runs import publish_all_years
from musterbook.quality.file_gaps import extract_file_gaps
from musterbook.rules import CURRENT
from musterbook.sources.absent_columns import find_missing_columns
from musterbook.sources.extracts import Extracts
from musterbook.sources.layout import LayoutError, select_layout
from musterbook.sources.schemas import SOURCE_LAYOUTS, get_required_columns
from musterbook.sql_definitions import build_sql_definition
from tests.support import (
    Warehouse,
    make_arrow_table,
    assert_same_rows,
    make_funded_warehouse,
    run_sql,
    values,
)

YEAR_FILE_TEMPLATES = {
    "partitioned": "cyear={}/rows.parquet",
    "flat": "year {}.parquet",
}
REQUIRED_PAY_LAYOUT = select_layout(
    SOURCE_LAYOUTS["base_pay"],
    (name for name in get_required_columns("base_pay") if name != "cyear"),
)


def write_yearly_files(
    warehouse, folder, table_name, form, transform=lambda year, table: table, **options
) -> str:
    """Write the warehouse to Parquet, splitting ``table_name`` into a file per year unless ``form`` is "one file"."""
    unsplit_dir = Path(warehouse.write(folder / "whole"))
    for path in unsplit_dir.iterdir():
        table = pq.read_table(path)
        if path.stem != table_name or form == "one file":
            pq.write_table(table, folder / path.name, **options)
            continue
        for year in set(table["cyear"].to_pylist()):
            year_table = table.filter(pc.field("cyear") == year)
            file = folder / path.name / YEAR_FILE_TEMPLATES[form].format(year)
            file.parent.mkdir(parents=True, exist_ok=True)
            output_table = (
                year_table.drop_columns("cyear")
                if form == "partitioned"
                else year_table
            )
            pq.write_table(transform(year, output_table), file, **options)
    return str(folder)


def count_scanned_rows(df) -> int:
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


@pytest.mark.parametrize("form", ["one file", *YEAR_FILE_TEMPLATES])
def test_snapshot_prunes_row_groups_by_effective_date(spark, tmp_path, plan_of, form):
    warehouse = Warehouse()
    for cyear in (2017, 2018):
        for start_year in (2016, 2017, 2018, 2019):
            for pers_id in "abc":
                dates = {
                    "start_date": f"{start_year}-10-01",
                    "end_date": f"{start_year + 1}-09-30",
                }
                warehouse.add("person", cyear=cyear, pers_id=pers_id, **dates)
    people_df = Extracts(
        spark, write_yearly_files(warehouse, tmp_path, "person", form, row_group_size=3)
    ).snapshot("person")
    assert [row.start_date.year - row.cyear for row in people_df.collect()] == [0] * 6
    assert count_scanned_rows(people_df) == 6
    pushed_filters = "".join(
        scan.split("ReadSchema")[0]
        for scan in plan_of(people_df).split("PushedFilters")[1:]
    )
    assert (
        "LessThanOrEqual(start_date,2018-10-01)" in pushed_filters
        and "GreaterThanOrEqual(end_date,2017-10-01)" in pushed_filters
    )


def test_discovers_widely_spaced_years_with_or_without_statistics(spark, tmp_path):
    warehouse = Warehouse().add("person", cyear=2018).add("person", cyear=9000)
    for write_stats in (True, False):
        source = write_yearly_files(
            warehouse,
            tmp_path / str(write_stats),
            "person",
            "one file",
            write_statistics=write_stats,
        )
        assert values(Extracts(spark, source).snapshot("person"), "cyear") == {
            2018: 1,
            9000: 1,
        }


@pytest.mark.parametrize("form", YEAR_FILE_TEMPLATES)
def test_missing_required_column_fails_job_and_reports_year(spark, tmp_path, form):
    def drop_columns_by_year(year, table):
        return table.drop_columns(
            {2016: ["fac_rnk_cd"], 2017: ["job_ttl"]}.get(year, [])
        )

    source = write_yearly_files(
        make_funded_warehouse(2016, 2017, 2018),
        tmp_path,
        "job_catalog",
        form,
        drop_columns_by_year,
    )
    with pytest.raises(LayoutError, match=r": job_catalog\.job_ttl in 2017$"):
        publish_all_years(spark, source, str(tmp_path / "target"))
    assert not (tmp_path / "target").exists()
    Extracts(spark, source, years=[2016, 2018]).require(["job_catalog"])


@pytest.mark.parametrize("form", YEAR_FILE_TEMPLATES)
def test_file_gaps_distinguish_missing_from_all_null_columns(spark, tmp_path, form):
    source = write_yearly_files(
        make_funded_warehouse(2017, 2018), tmp_path, "base_pay", form
    )
    assert extract_file_gaps(spark, source).isEmpty()
    original_file = (
        tmp_path / "base_pay.parquet" / YEAR_FILE_TEMPLATES[form].format(2018)
    )
    table = pq.ParquetFile(original_file).read()
    pq.write_table(
        table.slice(1).drop_columns(["anl_sal", "hrly_rate"]),
        original_file.with_name("late batch.parquet"),
    )
    null_grades = pc.if_else(False, table["pay_scale_lvl_cd"], None)
    null_grades_table = table.drop_columns("pay_scale_lvl_cd").append_column(
        "pay_scale_lvl_cd", null_grades
    )
    pq.write_table(null_grades_table, original_file.with_name("ungraded.parquet"))

    gaps_df = extract_file_gaps(spark, source, str(tmp_path / "reports"))
    assert values(gaps_df) == {("base_pay", 2018, "anl_sal", True, 5, 1): 1}
    (file,) = values(spark.read.parquet(f"{tmp_path}/reports/file_gaps"), "file")
    assert file.endswith("/late%20batch.parquet")


@pytest.mark.parametrize("form", YEAR_FILE_TEMPLATES)
def test_missing_required_column_fails_job_and_reports_file(spark, tmp_path, form):
    source = write_yearly_files(
        make_funded_warehouse(2017, 2018), tmp_path, "base_pay", form
    )
    original_file = (
        tmp_path / "base_pay.parquet" / YEAR_FILE_TEMPLATES[form].format(2018)
    )
    pq.write_table(
        pq.ParquetFile(original_file).read().drop_columns("anl_sal"),
        original_file.with_name("late batch.parquet"),
    )
    with pytest.raises(
        LayoutError,
        match=r": base_pay\.anl_sal in 1 of the files of 2018 \(.*/late batch.parquet\)$",
    ):
        publish_all_years(spark, source, str(tmp_path / "target"))
    assert not (tmp_path / "target").exists()
    Extracts(spark, source, years=[2017]).require(["base_pay"])


def test_finds_missing_columns_of_every_type_ignoring_nulls_and_extreme_values(
    spark, tmp_path
):
    extreme_rows = [
        {
            "src_stype": f"\U0010ffff{n}",
            "base_pay_end_date": f"1600-01-0{n}",
            "capc_util_lvl": n - 1000,
        }
        for n in (1, 2)
    ]
    table = make_arrow_table(
        ({"cyear": 2018, **row} for row in extreme_rows), SOURCE_LAYOUTS["base_pay"]
    )
    pq.write_table(
        table.rename_columns([name.upper() for name in table.column_names]),
        tmp_path / "whole.parquet",
    )
    for name in REQUIRED_PAY_LAYOUT:
        pq.write_table(table.drop_columns(name), tmp_path / f"{name}.parquet")
    missing = find_missing_columns(spark, str(tmp_path), REQUIRED_PAY_LAYOUT).collect()
    assert sorted((Path(file).stem, name) for _, file, name in missing) == sorted(
        (name, name) for name in REQUIRED_PAY_LAYOUT
    )


def test_reads_only_footer_when_no_columns_are_missing(spark, tmp_path):
    file = Path(make_funded_warehouse(2018).write(tmp_path)) / "base_pay.parquet"
    content = file.read_bytes()
    footer_size = pq.read_metadata(file).serialized_size + 8
    file.write_bytes(
        bytes(len(content) - footer_size) + content[-footer_size:]
    )  # Zero out everything but the footer.
    assert find_missing_columns(spark, str(file), REQUIRED_PAY_LAYOUT).collect() == []


def test_change_in_undeclared_pay_column_is_reported_as_update(spark, tmp_path):
    def add_bonus_column(year, table):
        return (
            table.append_column("shift.bonus", [[None, 5]]) if year == 2018 else table
        )

    source = write_yearly_files(
        make_funded_warehouse(2017, 2018),
        tmp_path,
        "base_pay",
        "partitioned",
        add_bonus_column,
    )
    assert values(extract_change_feed(spark, source), "pers_nbr", "change_type") == {
        (2, "update"): 1
    }


def test_bucketing_avoids_shuffle_for_appointment_joins_and_aggregations(
    spark, scrambled, tmp_path, plan_of
):
    target = str(tmp_path / "it's bucketed")
    bucket_extracts(spark, scrambled, target, buckets=4)
    census = Census(spark, target)
    for df, expected_joins in (
        (build_appointment_records(census.extracts, CURRENT), 3),
        (census.fund_shares(), 1),
    ):
        plan = plan_of(df)
        assert plan.count("SortMergeJoin") == expected_joins
        assert not re.search("Exchange hashpartitioning.*pers_nbr", plan)
    table_name = "cost_fund_distribution"
    assert_same_rows(
        census.table(table_name), run_sql(build_sql_definition(table_name), scrambled)
    )
    assert not any(
        table.name.startswith("bucketed") for table in spark.catalog.listTables()
    )
    with pytest.raises(FileExistsError):
        bucket_extracts(spark, scrambled, target)
