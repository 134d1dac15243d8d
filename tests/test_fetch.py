"""Tests for fetching dated extracts. Spark's JDBC reader is mocked and the connection URL is fictitious."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from musterbook.plans.steps import additional_ranks, position_star
from musterbook.publishing.fetch import IncompleteExtractError, fetch_dated_extracts
from musterbook.sources.database import Database
from musterbook.sources.extracts import Extracts
from musterbook.sources.schemas import ORG_TABLES, SOURCE_LAYOUTS
from tests.support import OPEN_END_DATE, make_arrow_table, make_funded_warehouse, values

AREAS = {2017: ("HR_20171026", "ORG_201710"), 2018: ("HR_20181025", "ORG_20181019")}


def write_areas(folder: Path, warehouse, transforms=None) -> str:
    """Write each year's extract areas. Each transform takes a table and returns the one to write, or None to skip it."""
    for year, areas in AREAS.items():
        for table_name, schema in SOURCE_LAYOUTS.items():
            table = make_arrow_table(
                (row for row in warehouse.rows[table_name] if row["cyear"] == year),
                schema,
            )
            table = (transforms or {}).get((year, table_name), lambda x: x)(
                table.drop_columns("cyear")
            )
            area_dir = folder / areas[table_name in ORG_TABLES]
            area_dir.mkdir(parents=True, exist_ok=True)
            if table is not None:
                pq.write_table(table, area_dir / f"{table_name}.parquet")
    return str(folder)


def test_fetch_handles_schema_drift_and_rerun_overwrites_only_its_year(spark, tmp_path):
    warehouse = (
        make_funded_warehouse(*AREAS)
        .add("fas_assignment", pers_nbr=1)
        .add("person", cyear=2017, pers_id="a")
    )
    for end_date in (OPEN_END_DATE, "2010-01-01", OPEN_END_DATE):
        warehouse.add("person", pers_id="a", end_date=end_date)
    transforms = {
        (2017, "job_catalog"): lambda table: table.drop_columns("fac_rnk_cd"),
        (2017, "crosswalk"): lambda table: table.rename_columns(
            [name.upper() for name in table.column_names]
        ),
        (2018, "fas_assignment"): lambda table: table.append_column(
            "fas_rnk_cd_6", [["FR03"]]
        ),
        (2018, "person"): lambda table: table.append_column(
            "dsbl_cd", [["N"] * 3]
        ).append_column("score", [[7] * 3]),
    }
    target = tmp_path / "target"
    report_df = fetch_dated_extracts(
        spark,
        write_areas(tmp_path / "first", warehouse, transforms),
        AREAS,
        str(target),
    )
    assert report_df.count() == 24
    assert set(
        values(
            report_df.filter(
                "coalesce(lacking, gained) IS NOT NULL OR table_name = 'org_master'"
            )
        )
    ) == {
        (2017, "job_catalog", "HR_20171026", "fac_rnk_cd", None, 2, 8),
        (2018, "fas_assignment", "HR_20181025", None, "fas_rnk_cd_6", 1, 4),
        (2018, "person", "HR_20181025", None, "dsbl_cd,score", 3, 15),
        *(
            (year, "org_master", area, None, None, 0, 0)
            for year, (_, area) in AREAS.items()
        ),
    }
    assert values(additional_ranks(spark, str(target)), "seq", "derived_rnk") == {
        (6, 3): 1
    }
    assert values(position_star(spark, str(target)), "cyear") == {2017: 2, 2018: 3}
    (file,) = target.glob("person.parquet/cyear=2018/*.parquet")
    assert pq.ParquetFile(file).read()["end_date"].to_pylist() == [
        date(2010, 1, 1),
        OPEN_END_DATE,
        OPEN_END_DATE,
    ]

    original_files = set(target.glob("*/cyear=2018/*.parquet"))
    narrow_type_transforms = {
        (2017, "person"): lambda table: table.append_column(
            "score", pa.array([1], pa.int8())
        )
    }
    corrected_source = write_areas(
        tmp_path / "corrected",
        make_funded_warehouse().add("person", cyear=2017, pers_id="z"),
        narrow_type_transforms,
    )
    rerun_report_df = fetch_dated_extracts(
        spark, corrected_source, {"2017": AREAS[2017]}, str(target)
    )
    assert values(rerun_report_df, "cyear", "row_count") == {
        (2017, 0): 11,
        (2017, 1): 1,
    }
    assert set(target.glob("*/cyear=2018/*.parquet")) == original_files
    people_df = Extracts(spark, str(target), as_stored=True).table("person")
    assert values(people_df, "pers_id", "dsbl_cd", "score") == {
        ("z", None, 1): 1,
        ("a", "N", 7): 3,
    }


def test_fetch_fails_before_writing_on_missing_table_or_required_column(
    spark, tmp_path
):
    transforms = {
        (2017, "person"): lambda table: table.drop_columns("start_date"),
        (2018, "org_level"): lambda table: None,
    }
    source = write_areas(
        tmp_path / "warehouse", make_funded_warehouse(*AREAS), transforms
    )
    with pytest.raises(
        IncompleteExtractError,
        match=r": person\.start_date in 2017, org_level in 2018$",
    ) as exc_info:
        fetch_dated_extracts(spark, source, AREAS, str(tmp_path / "target"))
    assert exc_info.value.missing == [
        (2017, "person", "start_date"),
        (2018, "org_level", None),
    ]
    assert not (tmp_path / "target").exists()


def test_jdbc_extracts_use_partitioned_reads_and_conform_to_schema(
    spark, tmp_path, monkeypatch
):
    folder = write_areas(tmp_path / "warehouse", make_funded_warehouse(2018))
    partition_options = {}

    def fake_load(reader, url, dbtable=None, query="", **options):
        assert (url, options["format"], options["user"]) == (
            "jdbc:example",
            "jdbc",
            "reader",
        )
        if query:
            return spark.sql(
                "SELECT 5.0BD, 9.0BD" if "pers_nbr" in query else "SELECT NULL, NULL"
            )
        if "partitionColumn" in options:
            partition_options[dbtable] = (
                options["lowerBound"],
                options["upperBound"],
                options["numPartitions"],
            )
        df = spark.read.parquet(f"{folder}/{dbtable.replace('.', '/')}.parquet")
        jdbc_types = {
            name: "decimal(38,10)" if dtype == "bigint" else dtype
            for name, dtype in df.dtypes
        }
        return df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name.upper()}"
                for name, dtype in jdbc_types.items()
            )
        )

    monkeypatch.setattr(DataFrameReader, "load", fake_load)
    monkeypatch.setattr(Database, "has_table", lambda database, table: True)
    fetch_dated_extracts(
        spark,
        "jdbc:example",
        {2018: AREAS[2018]},
        f"{tmp_path}/fetched",
        {"user": "reader"},
    )
    extracts = Extracts(spark, f"{tmp_path}/fetched")
    assert extracts.stored_layout("crosswalk") == SOURCE_LAYOUTS["crosswalk"]
    assert values(extracts.table("crosswalk"), "cyear", "pers_nbr", "pers_id") == {
        (2018, 1, "a"): 1,
        (2018, 2, "b"): 1,
    }
    assert extracts.table("fas_assignment").isEmpty()
    assert partition_options["HR_20181025.base_pay"] == ("5", "9", 16)
