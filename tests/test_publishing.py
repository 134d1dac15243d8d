"""Tests for reruns, appends and failure recovery in the publishing jobs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from musterbook.history.merges import merge_assignment_history, org_history_merge
from musterbook.publishing import tables
from musterbook.publishing.backfill import Backfill, resume_backfill
from musterbook.publishing.publication import CENSUS_TABLES, Publication
from musterbook.publishing.runs import append_census_year, publish_all_years
from musterbook.quality.quarantine import quarantine_cost_rows
from musterbook.reports.estimates import approx_positions_per_fund
from musterbook.session import map_concurrently
from musterbook.sources.layout import LayoutError, create_empty_df
from musterbook.sources.yearly_table import YearlyTable
from tests.support import make_funded_warehouse, values


def list_partition_files(target: Path, year: int) -> set[Path]:
    return set(target.glob(f"*/cyear={year}/*.parquet"))


def test_append_is_idempotent_and_rebuild_drops_stale_years(spark, tmp_path):
    target = tmp_path / "target"
    publish_all_years(
        spark, make_funded_warehouse(2016, 2017).write(tmp_path / "first"), str(target)
    )
    original_files = list_partition_files(target, 2016) | list_partition_files(
        target, 2017
    )

    new_source = make_funded_warehouse(2017, 2018).write(tmp_path / "later")
    append_summary = values(append_census_year(spark, new_source, str(target)))
    assert values(append_census_year(spark, new_source, str(target))) == append_summary
    assert {(name, year, added) for name, year, _, _, added in append_summary} == {
        (name, year, year == 2018)
        for name in CENSUS_TABLES
        for year in (2016, 2017, 2018)
    }
    assert (
        list_partition_files(target, 2016) | list_partition_files(target, 2017)
        == original_files
    )

    rebuild_summary = values(publish_all_years(spark, new_source, str(target)))
    assert set(rebuild_summary) == {
        row[:-1] for row in append_summary if row[1] != 2016
    }


def test_missing_table_or_column_fails_before_write(spark, tmp_path):
    complete = Path(make_funded_warehouse(2018).write(tmp_path / "complete"))
    partial = tmp_path / "partial"
    partial.mkdir()
    for path in complete.iterdir():
        if path.stem != "education":
            table = pq.read_table(path)
            pq.write_table(
                table.drop_columns({"anl_sal", "remark"} & set(table.column_names)),
                partial / path.name,
            )
    with pytest.raises(LayoutError, match=r": base_pay\.anl_sal, education$"):
        publish_all_years(spark, str(partial), str(tmp_path / "target"))
    assert not (tmp_path / "target").exists()


def test_append_rejects_schema_mismatch_and_unknown_years(spark, tmp_path):
    source = make_funded_warehouse(2018).write(tmp_path / "source")
    target = tmp_path / "target"
    table = Publication(spark, str(target)).table("employee_org_relation")
    for year in (2015, 2017):
        table.replace_year(create_empty_df(spark, table.layout), year)
    spark.sql("SELECT 1 AS pers_id").write.parquet(f"{table.path}/cyear=2016")
    with pytest.raises(LayoutError, match="cyear=2016: pers_id is int, not string"):
        append_census_year(spark, source, str(target))
    with pytest.raises(ValueError, match="2019"):
        append_census_year(spark, source, str(target), year=2019)
    assert not list_partition_files(target, 2018)


def test_rerun_overwrites_partitions_even_with_empty_results(spark, tmp_path):
    target = str(tmp_path / "target")
    tables.cost_fund_distribution(
        spark, make_funded_warehouse(2016, 2017, 2018).write(tmp_path / "first"), target
    )
    corrected = (
        make_funded_warehouse(2018)
        .appoint(1, "a", cyear=2017)
        .add("crosswalk", pers_nbr=1, pers_id="c")
    )
    published_df = tables.cost_fund_distribution(
        spark, corrected.write(tmp_path / "corrected"), target
    )
    assert values(published_df, "cyear") == {2016: 2, 2018: 3}
    duplicates_df = spark.read.parquet(f"{target}/cost_fund_distribution_repeats")
    assert values(duplicates_df) == {(1, "O1", "MSG1", 2, 2018): 1}


def test_single_year_load_with_full_catalogs_preserves_other_partitions(
    spark, tmp_path
):
    target = tmp_path / "target"
    initial = make_funded_warehouse(2017, 2018)
    for cyear in (2017, 2018):
        initial.add("crosswalk", cyear=cyear, pers_nbr=1, pers_id="a")
    publish_all_years(spark, initial.write(tmp_path / "first"), str(target))
    files_2017 = list_partition_files(target, 2017)
    files_2018 = list_partition_files(target, 2018)
    assert len({file.parents[1] for file in files_2017}) == len(CENSUS_TABLES) + 2

    incremental = make_funded_warehouse(2018)
    incremental.rows |= {
        catalog: initial.rows[catalog]
        for catalog in ("job_catalog", "fund_master", "org_level")
    }
    source = incremental.write(tmp_path / "delivery")
    map_concurrently(
        spark,
        lambda name: getattr(tables, name)(spark, source, str(target)),
        CENSUS_TABLES,
    )
    tables.academic_detail(spark, source, str(target), years=[2017])
    assert list_partition_files(target, 2017) == files_2017
    assert not list_partition_files(target, 2018) & files_2018
    for name in ("person_position_job", "cost_fund_distribution"):
        assert values(
            spark.read.parquet(f"{target}/{name}_repeats"), "cyear", "row_count"
        ) == {(2017, 2): 1}


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (quarantine_cost_rows, "cost_distribution", "wt_pct"),
        (approx_positions_per_fund, "cost_distribution", "fund"),
        (merge_assignment_history, "primary_assignment", "org_cd"),
        (org_history_merge, "org_level", "mau_code"),
    ],
)
def test_renamed_column_fails_before_write(spark, tmp_path, job, table, column):
    path = Path(
        make_funded_warehouse(2018).write(tmp_path / "source"), f"{table}.parquet"
    )
    pq.write_table(pq.read_table(path).rename_columns({column: "renamed"}), path)
    with pytest.raises(LayoutError, match=rf"{table}\.{column}$"):
        job(spark, str(path.parent), str(tmp_path / "target"))
    assert not (tmp_path / "target").exists()


def test_rebuild_resets_backfill_progress_and_duplicates_and_is_reflected_in_view(
    spark, tmp_path
):
    target = str(tmp_path / "target")
    source = (
        make_funded_warehouse(2017, 2018)
        .add("crosswalk", cyear=2017, pers_nbr=1, pers_id="a")
        .write(tmp_path / "both")
    )
    publication = Publication(spark, target)
    resume_backfill(spark, source, target)
    assert values(publication.repeats("person_position_job").read(), "cyear") == {
        2017: 1
    }

    publish_all_years(
        spark, make_funded_warehouse(2018).write(tmp_path / "newest"), target
    )
    assert publication.repeats("person_position_job").read().isEmpty()
    assert values(
        tables.register_position_org_view(publication, "roster"), "pers_id"
    ) == {"a": 1, "b": 1}

    assert values(resume_backfill(spark, source, target), "cyear", "row_count") == {
        (2017, 3): 1,
        (2018, 2): 1,
    }
    assert values(spark.table("roster"), "pers_id") == {"a": 1, "b": 1}


def test_backfill_resumes_after_partial_partition_write(spark, tmp_path):
    class PartialWriteTable(YearlyTable):
        def replace_year(self, df, year):
            super().replace_year(
                df.withColumn("pers_id", lit("partial")) if year == 2017 else df, year
            )
            if year == 2017:
                raise ConnectionError

    warehouse = make_funded_warehouse(2016, 2017).appoint(
        1, "a", cyear=2018, emp_status_cd="0"
    )
    source = warehouse.write(tmp_path / "source")
    target = tmp_path / "target"
    table = Publication(spark, str(target)).table("person_position_job")
    with pytest.raises(ConnectionError):
        Backfill(
            source, PartialWriteTable(spark, table.path, table.layout), years_per_pass=1
        ).run()
    committed_files = list_partition_files(target, 2016)

    summary_df = resume_backfill(spark, source, str(target))
    assert set(values(summary_df)) == {
        (2016, 1, 2, 2),
        (2017, 2, 2, 2),
        (2018, 2, 0, 0),
    }
    assert values(table.read(), "pers_id") == {"a": 2, "b": 2}
    assert list_partition_files(target, 2016) == committed_files


def test_backfill_resumes_after_first_write_fails(spark, tmp_path):
    class FailingWriteTable(YearlyTable):
        def replace_year(self, df, year):
            super().replace_year(df.withColumn("name", raise_error("disk full")), year)

    source = make_funded_warehouse(2018).write(tmp_path / "source")
    target = str(tmp_path / "target")
    table = Publication(spark, target).table("person_position_job")
    with pytest.raises(PySparkException, match="disk full"):
        Backfill(source, FailingWriteTable(spark, table.path, table.layout)).run()
    assert values(resume_backfill(spark, source, target), "cyear", "row_count") == {
        (2018, 2): 1
    }


def test_registered_view_is_queryable_by_name(spark, published):
    tables.register_position_org_view(Publication(spark, published))
    assert not spark.sql(
        "SELECT home_org_cd FROM position_org_view WHERE payer_org = 'Y'"
    ).isEmpty()


def test_quarantine_is_cleared_once_the_rows_are_corrected(spark, tmp_path):
    target = str(tmp_path / "target")
    invalid_warehouse = make_funded_warehouse(2018).add(
        "cost_distribution", pers_nbr=9, fund="MSG1 ", wt_pct=101
    )
    path = Path(
        invalid_warehouse.write(tmp_path / "faulty"), "cost_distribution.parquet"
    )
    pq.write_table(
        pq.read_table(path).append_column("memo", [["", "", "undeclared"]]), path
    )
    summary_df = quarantine_cost_rows(spark, str(path.parent), target)
    assert set(values(summary_df, "outcome", "row_count")) == {
        ("accepted", 2),
        ("unknown_fund", 1),
    }
    quarantined_df = spark.read.parquet(f"{target}/quarantined_costs")
    assert values(quarantined_df, "fund", "wt_pct", "memo") == {
        ("MSG1 ", 101, "undeclared"): 1
    }
    summary_df = quarantine_cost_rows(
        spark, make_funded_warehouse(2018).write(tmp_path / "corrected"), target
    )
    assert set(values(summary_df, "outcome", "row_count")) == {("accepted", 2)}
