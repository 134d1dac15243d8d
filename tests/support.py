"""Shared test helpers for building synthetic extracts and comparing results with DuckDB."""

import math
import os
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from musterbook.sources.layout import Layout
from musterbook.sources.schemas import SOURCE_LAYOUTS, VALIDITY_COLUMNS

YEAR = 2018
OPEN_END_DATE = date(9999, 12, 31)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(5,2)": pa.decimal128(5, 2),
    "decimal(7,2)": pa.decimal128(7, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
}


def require_data_folder(name: str) -> str:
    """Return the path to a folder of sample extracts, or skip the test if ``TEST_DATA_DIR`` is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_arrow_table(rows: Iterable[Mapping], layout: Layout) -> pa.Table:
    """Build an Arrow table with the schema in ``layout``. Values may be strings; omitted columns are null."""
    rows = list(rows)
    assert not {name for row in rows for name in row} - layout.keys()
    string_columns = {
        name: [None if row.get(name) is None else str(row[name]) for row in rows]
        for name in layout
    }
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in layout.items()}
    )
    return pa.table(string_columns, pa.schema(dict.fromkeys(layout, pa.string()))).cast(
        schema
    )


class Warehouse:
    """Builder for a small set of extracts. All people, names and tax IDs are synthetic."""

    def __init__(self):
        self.rows = {table: [] for table in SOURCE_LAYOUTS}

    def add(self, table: str, **fields) -> "Warehouse":
        """Add a row, defaulting to ``YEAR`` and an open-ended validity period."""
        default_validity = dict(
            zip(
                VALIDITY_COLUMNS.get(table, ()),
                (date(2000, 1, 1), OPEN_END_DATE),
                strict=False,
            )
        )
        self.rows[table].append({"cyear": YEAR, **default_validity, **fields})
        return self

    def appoint(self, pers_nbr: int, pers_id: str | None, **fields) -> "Warehouse":
        """Add an active, salaried, full-time faculty appointment with its own job code.

        Each of ``fields`` is set in the tables that have that column; validity dates apply only to the assignment.
        """
        dates = {
            name: fields.pop(name)
            for name in ("start_date", "end_date")
            if name in fields
        }
        fields = {
            "pers_nbr": pers_nbr,
            "pers_id": pers_id,
            "job_cd": f"J{pers_nbr}",
            "org_cd": "O1",
            "emp_cat_cd": "FFF",
            "src_stype": "0",
            "capc_util_lvl": 100,
            "anl_sal": 50000,
            "pay_scale_lvl_cd": "10",
            "emp_status_cd": "3",
            **fields,
        }
        tables = (
            "primary_assignment",
            "crosswalk",
            "job_catalog",
            "base_pay",
            "personnel_action",
        )
        assert all(
            any(name in SOURCE_LAYOUTS[table] for table in tables) for name in fields
        )
        for table in tables:
            table_fields = {
                name: value
                for name, value in fields.items()
                if name in SOURCE_LAYOUTS[table]
            }
            self.add(
                table,
                **table_fields,
                **(dates if table == "primary_assignment" else {}),
            )
        return self

    def charge(self, pers_nbr: int, fund: str | None, **fields) -> "Warehouse":
        """Add a cost distribution row, posted (``DIST``) by default."""
        return self.add(
            "cost_distribution",
            pers_nbr=pers_nbr,
            fund=fund,
            **{"lbr_dstr_tbl_typ": "DIST", **fields},
        )

    def write(self, folder: Path) -> str:
        """Write all twelve tables to Parquet, including empty ones, and return the folder path."""
        folder.mkdir(parents=True, exist_ok=True)
        for table, rows in self.rows.items():
            pq.write_table(
                make_arrow_table(rows, SOURCE_LAYOUTS[table]),
                folder / f"{table}.parquet",
            )
        return str(folder)


def make_funded_warehouse(*years: int) -> Warehouse:
    """Build extracts with one faculty member and one clerk per year, so all seven census tables have rows."""
    warehouse = Warehouse()
    for cyear in years:
        warehouse.appoint(1, "a", cyear=cyear).appoint(
            2, "b", cyear=cyear, emp_cat_cd="SC"
        )
        warehouse.add(
            "org_level",
            cyear=cyear,
            org_code="O1",
            structure_type="HR",
            mau_code="10",
            dept_code="100",
        )
        warehouse.add(
            "fund_master", cyear=cyear, fund="MSG1", org_cd="O1", fund_grp_cd="GF"
        )
        cost_row = {
            "cyear": cyear,
            "fund": "MSG1",
            "lbr_dstr_tbl_typ": "DIST",
            "wt_pct": 100,
        }
        warehouse.add("cost_distribution", pers_nbr=1, **cost_row).add(
            "cost_distribution", pers_nbr=2, **cost_row
        )
    return warehouse


def values(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows into a Counter of tuples, or of scalars if there is only one column."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(row[0] if len(row) == 1 else tuple(row) for row in rows)


def run_sql(statement: str, source: str) -> pa.Table:
    """Run DuckDB SQL over the source tables in a folder."""
    with duckdb.connect() as connection:
        for table in SOURCE_LAYOUTS:
            connection.read_parquet(f"{source}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, including duplicates. Doubles are compared with a tolerance."""
    actual = actual_df.toArrow()
    types = {field.name: field.type for field in actual.schema}
    assert types == {field.name: field.type for field in expected.schema}
    columns = sorted(types, key=lambda name: (types[name] == pa.float64(), name))

    def to_sorted_rows(table: pa.Table) -> list[tuple]:
        rows = zip(*(table[name].to_pylist() for name in columns), strict=True)
        return sorted(
            rows,
            key=lambda row: [
                (v is None, round(v, 6) if isinstance(v, float) else v) for v in row
            ],
        )

    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected), strict=True
    ):
        mismatches = {
            name: (left, right)
            for name, left, right in zip(columns, actual_row, expected_row, strict=True)
            if left != right
            and not (
                isinstance(left, float)
                and right is not None
                and math.isclose(left, right)
            )
        }
        assert (
            not mismatches
        ), f"{mismatches} in {dict(zip(columns, actual_row, strict=True))}"
