"""Streaming aggregation of cost distribution rows into pay totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct

from musterbook.functions.dates import census_date, is_effective_on
from musterbook.functions.measures import MONEY_TYPE, total
from musterbook.operators.joins import lookup_join
from musterbook.sources.extracts import Extracts, filter_booked_costs
from musterbook.sources.keyed_table import KeyedTable
from musterbook.sources.layout import text
from musterbook.sources.scratch import materialize, resolve_output_folder
from musterbook.streaming.runner import (
    FILES_PER_BATCH,
    read_source_stream,
    upsert_stream_aggregate,
)

_KEY_LAYOUT = {"cyear": "int", "matched": "boolean", **text("org_cd", "fund_grp_cd")}
_LAYOUT = {**_KEY_LAYOUT, "row_count": "bigint", "amount": MONEY_TYPE}


def get_latest_fund_owners(funds: DataFrame) -> DataFrame:
    """Return the latest paying org and fund group per year and fund, so joins do not double-count costs."""
    latest = F.max(struct("start_date", "org_cd", "fund_grp_cd"))
    return funds.groupBy("cyear", "fund").agg(
        latest["org_cd"].alias("org_cd"),
        latest["fund_grp_cd"].alias("fund_grp_cd"),
        lit(True).alias("matched"),
    )


def aggregate_census_charges(costs: DataFrame, fund_owners: DataFrame) -> DataFrame:
    """Aggregate booked costs effective on the census date by paying org and fund group."""
    return (
        lookup_join(
            filter_booked_costs(costs).filter(is_effective_on(census_date())),
            fund_owners,
            ["cyear", "fund"],
        )
        .fillna({"matched": False})
        .groupBy(*_KEY_LAYOUT)
        .agg(
            count("*").alias("row_count"),
            total("pymt_wage_typ_amt", MONEY_TYPE).alias("amount"),
        )
    )


def stream_fund_charges(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    catalogs: str | None = None,
) -> DataFrame:
    """Incrementally update ``fund_charges`` in ``target`` using ``aggregate_census_charges``.

    The fund master is a static table read from the ``catalogs`` folder, which defaults to ``source``.
    """
    fund_owners = materialize(
        get_latest_fund_owners(
            Extracts(spark, catalogs or source).snapshot("fund_master")
        ),
        "funds",
    )
    table = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, target)}/fund_charges",
        _LAYOUT,
        list(_KEY_LAYOUT),
    )
    return upsert_stream_aggregate(
        aggregate_census_charges(
            read_source_stream(spark, source, "cost_distribution", files_per_batch),
            fund_owners,
        ),
        table,
    )
