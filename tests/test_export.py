"""Tests for exporting census years to files and mock databases. All connection URLs are fictitious."""

import re
from contextlib import nullcontext
from unittest.mock import Mock, call

import duckdb
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import explode, lit, raise_error

from musterbook.plans.layouts import LAYOUTS
from musterbook.publishing.export import ValueOverflowError, export_census_year
from musterbook.publishing.publication import CENSUS_TABLES, open_publication
from musterbook.publishing.runs import publish_all_years
from musterbook.sources.database import Database, Dialect
from musterbook.sources.destinations import DatabaseDestination, FileDestination
from musterbook.sources.layout import LayoutError
from tests.support import make_funded_warehouse, values

LAYOUT = {
    "cyear": "int",
    "name": "string",
    "number": "bigint",
    "fte": "decimal(24,9)",
    "age": "double",
    "day": "date",
}


@pytest.fixture(scope="module")
def publication(spark, tmp_path_factory):
    """Publish two years, the second with values at and beyond the database column limits."""
    warehouse = make_funded_warehouse(2017, 2018).appoint(
        2**31 - 1, "fits", pos_ttl="𝒳" * 255, pos_nbr=-(2**31)
    )
    warehouse.appoint(2**31, "large", pos_ttl="x" * 255 + " ").appoint(
        5, "long", job_ttl="y" * 300
    )
    folder = tmp_path_factory.mktemp("exported")
    publish_all_years(
        spark, warehouse.write(folder / "source"), str(folder / "published")
    )
    return open_publication(spark, str(folder / "published"))


def test_export_fails_before_writing_on_overflow_or_unknown_year(
    spark, publication, tmp_path
):
    expected_message = "1 of employee_org_relation in 2018 (pers_nbr); 2 of person_position_job in 2018 (job_ttl,pers_nbr,pos_ttl)"
    with pytest.raises(ValueOverflowError, match=f": {re.escape(expected_message)}$"):
        export_census_year(
            spark,
            publication.folder,
            f"{tmp_path}/database",
            target=f"{tmp_path}/reports",
        )
    with pytest.raises(ValueError, match="nothing for 2019"):
        export_census_year(
            spark,
            publication.folder,
            f"{tmp_path}/database",
            [2019],
            f"{tmp_path}/reports",
        )
    assert not any(tmp_path.iterdir())


def test_export_adds_and_overwrites_year_without_changing_other_partitions(
    spark, publication, tmp_path
):
    destination = FileDestination(spark, f"{tmp_path}/database", LAYOUTS)
    reports_dir = f"{tmp_path}/reports"
    export_census_year(
        spark, publication.folder, destination.folder, [2017], reports_dir
    )
    original_files = set(tmp_path.glob("database/*/cyear=2017/*.parquet"))
    totals_df = spark.read.parquet(f"{reports_dir}/fte_totals").filter(
        "measure = 'fyaffte'"
    )
    assert values(totals_df, "cyear", "destination_total", "published_total") == {
        (2017, 1, 1): 1,
        (2018, 0, 1): 1,
    }

    positions_table = destination.table("person_position_job")
    positions_table.replace_years(positions_table.read().withColumn("cyear", lit(2018)))
    result_df = export_census_year(
        spark,
        publication.folder,
        destination.folder,
        target=reports_dir,
        set_aside=True,
    )
    assert set(
        values(
            result_df.filter("output_name = 'person_position_job'").drop("output_name")
        )
    ) == {
        (2017, 2, 2, 0, None),
        (2018, 3, 3, 2, "job_ttl,pers_nbr,pos_ttl"),
    }
    row_counts_df = result_df.selectExpr(
        "output_name", "cyear", "loaded_rows + misfit_rows"
    )
    assert values(row_counts_df) == values(publication.summary().drop("people"))
    assert set(tmp_path.glob("database/*/cyear=2017/*.parquet")) == original_files

    quarantined_rows = values(
        spark.read.parquet(f"{reports_dir}/misfits/person_position_job"),
        *positions_table.layout,
    )
    assert quarantined_rows + values(positions_table.read()) == values(
        publication.read("person_position_job")
    )
    assert dict(spark.read.parquet(positions_table.path).dtypes)["pers_nbr"] == "int"
    assert set(
        values(spark.read.parquet(f"{reports_dir}/fte_totals"), "difference")
    ) == {0}
    column_counts = values(
        spark.read.parquet(f"{reports_dir}/column_types").dropna(), "output_name"
    )
    assert column_counts == {name: len(LAYOUTS[name]) for name in CENSUS_TABLES}


def make_staff_df(spark, *names):
    df = spark.range(0, 1, 1, 1).select(explode(lit(list(names))).alias("name"))
    constants = "7L AS number", "0.5 AS fte", "1D AS age", "DATE '2018-10-01' AS day"
    return df.selectExpr("2018 AS cyear", "name", *constants)


def test_failed_load_preserves_existing_rows(spark, tmp_path):
    destination = FileDestination(spark, str(tmp_path), {"staff": LAYOUT})
    destination.replace_years({"staff": make_staff_df(spark, "a", "b")}, [2018])
    failing_df = make_staff_df(spark, "c").union(
        make_staff_df(spark, "d").withColumn("name", raise_error("disk full"))
    )
    with pytest.raises(PySparkException, match="disk full"):
        destination.replace_years({"staff": failing_df}, [2018])
    assert values(destination.table("staff").read(), "name") == {"a": 1, "b": 1}


@pytest.mark.parametrize(
    ("url", "text", "integer", "double"),
    [
        (
            "jdbc:postgresql://example/census",
            "VARCHAR(255)",
            "INTEGER",
            "DOUBLE PRECISION",
        ),
        ("jdbc:sqlserver://example", "NVARCHAR(510)", "INT", "FLOAT"),
        (
            "jdbc:oracle:thin:@example",
            "VARCHAR2(255 CHAR)",
            "NUMBER(10)",
            "BINARY_DOUBLE",
        ),
    ],
)
def test_dialect_maps_spark_types_to_database_types(spark, url, text, integer, double):
    types = Database(spark, url).dialect.column_types(LAYOUT)
    assert list(types.values()) == [
        integer,
        text,
        integer,
        "DECIMAL(24,9)",
        double,
        "DATE",
    ]
    with pytest.raises(LayoutError, match="tags"):
        Dialect().column_types({"tags": "array<string>"})


class RecordingDatabase(Database):
    """Fake database that records transactions. ``on_append`` transforms each appended DataFrame before it is stored."""

    def __init__(self, spark, tables=None, on_append=lambda df: df):
        super().__init__(spark, "jdbc:example")
        self.tables = tables or {}
        self.arrives = on_append
        self.transactions = []

    def has_table(self, table):
        return table in self.tables

    def read(self, table):
        return self.tables[table]

    def append(self, df, table):
        self.tables[table] = self.arrives(df)

    def query(self, statement):
        table = re.search(r"FROM (\w+)", statement)[1]
        result = duckdb.from_arrow(self.tables[table].toArrow()).query(table, statement)
        return self.spark.createDataFrame(result.to_arrow_table())

    def transact(self, *statements):
        self.transactions.append(
            [
                re.sub(r"load_[0-9a-f]{24}", "staging", statement)
                for statement in statements
            ]
        )


def load(database, df):
    DatabaseDestination(
        database, {"staff": {"cyear": "int", "name": "string"}}
    ).replace_years({"staff": df.select("cyear", "name")}, [2017, 2018])


def test_database_load_stages_rows_and_replaces_years_in_one_transaction(spark):
    database = RecordingDatabase(spark)
    load(database, make_staff_df(spark, "a", "a"))
    assert database.transactions == [
        ['CREATE TABLE staff ("cyear" INTEGER, "name" VARCHAR(255))'],
        [
            'CREATE TABLE staging ("cyear" INTEGER, "name" VARCHAR(255), "load_row" DECIMAL(19,0))'
        ],
        [
            'DELETE FROM staff WHERE "cyear" IN (2017, 2018)',
            'INSERT INTO staff ("cyear", "name") SELECT "cyear", "name" FROM staging',
        ],
        ["DROP TABLE staging"],
    ]


def test_deduplicates_rows_staged_twice_by_task_retry(spark):
    existing_tables = {"staff": spark.sql("SELECT 2016 AS CYEAR, 'z' AS NAME")}
    database = RecordingDatabase(
        spark, existing_tables, lambda df: spark.createDataFrame(df.collect() * 2)
    )
    load(database, make_staff_df(spark, "a", "a"))
    assert database.transactions[-2] == [
        'DELETE FROM staff WHERE "CYEAR" IN (2017, 2018)',
        'INSERT INTO staff ("CYEAR", "NAME") SELECT "cyear", "name" FROM (SELECT DISTINCT * FROM staging) staged',
    ]
    with pytest.raises(LayoutError, match="staff lacks age, day, fte, number"):
        DatabaseDestination(database, {"staff": LAYOUT}).check_layout("staff")


def test_incomplete_staging_load_leaves_target_unchanged(spark):
    database = RecordingDatabase(
        spark, {"staff": make_staff_df(spark, "z")}, lambda df: df.limit(1)
    )
    with pytest.raises(RuntimeError, match="1 of the 2 rows"):
        load(database, make_staff_df(spark, "a", "b"))
    assert [statement.split(" (")[0] for (statement,) in database.transactions] == [
        "CREATE TABLE staging",
        "DROP TABLE staging",
    ]


def test_yearly_totals_are_pushed_down_to_database(spark):
    database = RecordingDatabase(spark, {"staff": make_staff_df(spark, "a", "a", "b")})
    destination = DatabaseDestination(database, {"staff": LAYOUT, "absent": LAYOUT})
    totals_df = destination.yearly_totals("staff", "name", ["fte"])
    assert [row.asDict() for row in totals_df.collect()] == [
        {"cyear": 2018, "loaded_rows": 3, "people": 2, "fte": 1.5}
    ]
    assert destination.yearly_totals("absent", "name", ["fte"]).isEmpty()


def test_transaction_rolls_back_if_any_statement_fails(spark, monkeypatch):
    database = Database(spark, "jdbc:example", {"user": "writer"})
    connection = Mock()
    with pytest.raises(Py4JJavaError, match="No suitable driver"):
        database.has_table("staff")
    monkeypatch.setattr(database, "_connect", lambda: nullcontext(connection))
    connection.createStatement.return_value.execute.side_effect = [
        None,
        None,
        ConnectionError,
    ]
    database.transact("first")
    with pytest.raises(ConnectionError):
        database.transact("second", "third")
    begin_calls = [call.createStatement(), call.setAutoCommit(False)]
    assert connection.method_calls == [
        *begin_calls,
        call.commit(),
        *begin_calls,
        call.rollback(),
    ]


def test_executors_write_in_append_mode(spark, monkeypatch):
    calls = []
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda writer, **options: calls.append(options)
    )
    Database(spark, "jdbc:example", {"user": "writer"}, connections=4).append(
        make_staff_df(spark, "a"), "staging"
    )
    assert [
        (options["mode"], options["dbtable"], options["user"], options["numPartitions"])
        for options in calls
    ] == [("append", "staging", "writer", 4)]
