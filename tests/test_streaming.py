"""Compare streaming jobs with pure Python references, using out-of-order input and a crash after a batch write."""

import random
from collections import Counter, defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from musterbook.sources.keyed_table import KeyedTable
from musterbook.streaming.actions import stream_current_status, stream_monthly_actions
from musterbook.streaming.charges import stream_fund_charges
from musterbook.streaming.hires import stream_hire_pay_match
from tests.support import values


@pytest.fixture
def rows_of(scrambled):
    return lambda table_name: pq.read_table(
        f"{scrambled}/{table_name}.parquet"
    ).to_pylist()


@pytest.fixture
def streamed(spark, scrambled, tmp_path, monkeypatch):
    """Run a job on two files per table, crash before the second batch commits, then add a third file and restart."""
    original_upsert = KeyedTable.upsert

    def upsert_and_crash(table, rows, version):
        original_upsert(table, rows, version)
        if version == 1:
            raise ConnectionError("crash after storing")

    def write_input_batch(table_names, batch_index):
        for name in table_names:
            table = pq.read_table(f"{scrambled}/{name}.parquet")
            shuffled_indices = random.Random(3).sample(
                range(table.num_rows), table.num_rows
            )
            input_dir = tmp_path / "inbox" / f"{name}.parquet"
            input_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                table.take(shuffled_indices[batch_index::3]),
                input_dir / f"delivery-{batch_index}.parquet",
            )

    def run_with_restart(job, table_names, **options):
        job_args = (spark, str(tmp_path / "inbox"), str(tmp_path / "target"), 1)
        write_input_batch(table_names, 0)
        write_input_batch(table_names, 1)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash after storing"
        ):
            patch.setattr(KeyedTable, "upsert", upsert_and_crash)
            job(*job_args, **options)
        write_input_batch(table_names, 2)
        return values(job(*job_args, **options))

    return run_with_restart


def group_by_key(rows, *key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in key_columns)].append(row)
    return groups


def get_max_row(rows, *columns):
    """Return the maximum row ordered by the given columns, with nulls sorting lowest."""
    return max(
        rows,
        key=lambda row: [(row[name] is not None, row[name]) for name in columns],
        default=None,
    )


def filter_active_on_census_date(rows):
    return [
        row
        for row in rows
        if row["start_date"] <= date(row["cyear"], 10, 1) <= row["end_date"]
    ]


def test_current_status(streamed, rows_of):
    expected = Counter()
    for rows in group_by_key(rows_of("personnel_action"), "pers_nbr").values():
        latest = get_max_row(
            rows, "cyear", "start_date", "entered_at", "emp_status_cd", "actn_typ_cd"
        )
        output_values = (
            latest[name]
            for name in (
                "pers_nbr",
                "cyear",
                "start_date",
                "actn_typ_cd",
                "emp_status_cd",
            )
        )
        expected[(*output_values, len(rows))] += 1
    assert streamed(stream_current_status, ["personnel_action"]) == expected


def test_monthly_actions(streamed, rows_of):
    action_counts, late_counts = Counter(), Counter()
    for (_, start, action_type), rows in group_by_key(
        rows_of("personnel_action"), "pers_nbr", "start_date", "actn_typ_cd"
    ).items():
        first_entry_date = min(
            (row["entered_at"].date() for row in rows if row["entered_at"]),
            default=start,
        )
        action_counts[start.replace(day=1), action_type] += 1
        late_counts[start.replace(day=1), action_type] += (
            first_entry_date - start
        ).days > 30
    expected = Counter(
        (*key, count, late_counts[key]) for key, count in action_counts.items()
    )
    assert streamed(stream_monthly_actions, ["personnel_action"]) == expected


def test_fund_charges(streamed, rows_of, scrambled):
    funds_by_key = group_by_key(
        filter_active_on_census_date(rows_of("fund_master")), "cyear", "fund"
    )
    amounts_by_key = defaultdict(list)
    for cost in filter_active_on_census_date(rows_of("cost_distribution")):
        if cost["lbr_dstr_tbl_typ"] == "DIST":
            fund = (
                get_max_row(
                    funds_by_key[cost["cyear"], cost["fund"]],
                    "start_date",
                    "org_cd",
                    "fund_grp_cd",
                )
                or {}
            )
            key = cost["cyear"], bool(fund), fund.get("org_cd"), fund.get("fund_grp_cd")
            amounts_by_key[key].append(cost["pymt_wage_typ_amt"] or 0)
    expected = Counter(
        (*key, len(amounts), sum(amounts)) for key, amounts in amounts_by_key.items()
    )
    assert (
        streamed(stream_fund_charges, ["cost_distribution"], catalogs=scrambled)
        == expected
    )


def test_hire_pay_match(streamed, rows_of):
    pay_by_key = group_by_key(rows_of("base_pay"), "cyear", "pers_nbr", "src_stype")
    actions_by_key = group_by_key(
        rows_of("personnel_action"), "cyear", "pers_nbr", "start_date", "actn_typ_cd"
    )
    expected = Counter()
    for year, pers_nbr, action_date, action_type in actions_by_key:
        if action_type == "ZA" and date(year - 1, 10, 2) <= action_date <= date(
            year, 10, 1
        ):
            pay_in_window = [
                row
                for row in pay_by_key[year, pers_nbr, "0"]
                if 0 <= (row["base_pay_start_date"] - action_date).days <= 31
            ]
            first_pay_date = min(
                (row["base_pay_start_date"] for row in pay_in_window), default=None
            )
            matched_pay = (
                get_max_row(
                    group_by_key(pay_in_window, "base_pay_start_date")[
                        (first_pay_date,)
                    ],
                    "anl_sal",
                )
                or {}
            )
            expected[
                year, pers_nbr, action_date, first_pay_date, matched_pay.get("anl_sal")
            ] += 1
    assert any(pay_date for _, _, _, pay_date, _ in expected)
    assert streamed(stream_hire_pay_match, ["personnel_action", "base_pay"]) == expected
