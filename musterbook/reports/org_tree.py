"""Reports on an org tree of arbitrary depth, which may contain multiple parents, missing parents and cycles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    explode,
    lit,
    sort_array,
)

from musterbook import codes
from musterbook.functions.measures import sum_if
from musterbook.operators.graph import shortest_paths
from musterbook.operators.joins import lookup_join, splittable_join
from musterbook.sources.extracts import Extracts
from musterbook.sources.schemas import APPOINTMENT_KEY

_ORG_KEY = ["cyear", "org_code"]


def org_ancestors(spark: SparkSession, source: str) -> DataFrame:
    """Build a closure table pairing each org with itself and its ancestors, with shortest-path depth and a cycle flag."""
    orgs = Extracts(spark, source).table("org_master")
    edges = orgs.select(
        "cyear", col("org_code").alias("source"), col("parent_org_code").alias("target")
    ).dropna()
    paths = shortest_paths(edges, ["cyear"]).withColumnsRenamed(
        {"source": "org_code", "target": "ancestor_code"}
    )
    is_cycle = col("org_code") == col("ancestor_code")
    self_paths = orgs.select(
        *_ORG_KEY, col("org_code").alias("ancestor_code"), lit(0).alias("depth")
    ).distinct()
    cyclic_orgs = paths.filter(is_cycle).select(*_ORG_KEY, lit(True).alias("in_loop"))
    return lookup_join(
        self_paths.unionByName(paths.filter(~is_cycle)), cyclic_orgs, _ORG_KEY
    ).fillna({"in_loop": False})


def org_subtree_headcount(spark: SparkSession, source: str) -> DataFrame:
    """Count distinct active appointments in each org, both directly and across its whole subtree.

    Appointments assigned to the same set of orgs are pre-aggregated, so ancestors
    are joined once per set rather than once per appointment.
    """
    extracts = Extracts(spark, source)
    ancestors = org_ancestors(spark, source).drop("in_loop")
    active_appointments = extracts.snapshot("personnel_action").filter(
        col("emp_status_cd") == codes.ACTIVE
    )
    assignments = extracts.snapshot("primary_assignment").withColumnRenamed(
        "org_cd", "org_code"
    )
    active_assignments = splittable_join(
        assignments,
        active_appointments.select(*APPOINTMENT_KEY).distinct(),
        APPOINTMENT_KEY,
        "left_semi",
    )
    org_sets = (
        lookup_join(
            active_assignments,
            extracts.table("org_master").select(*_ORG_KEY).distinct(),
            _ORG_KEY,
            "left_semi",
        )
        .groupBy(*APPOINTMENT_KEY)
        .agg(sort_array(collect_set("org_code")).alias("orgs"))
        .groupBy("cyear", "orgs")
        .agg(count("*").alias("positions"), F.min("pers_nbr").alias("set_id"))
        .select("cyear", "set_id", "positions", explode("orgs").alias("org_code"))
    )
    is_self_path = col("depth") == 0
    headcounts = (
        splittable_join(org_sets, ancestors, _ORG_KEY)
        .groupBy("cyear", "ancestor_code", "set_id", "positions")
        .agg(bool_or(is_self_path).alias("direct"))
        .groupBy("cyear", "ancestor_code")
        .agg(
            sum_if(col("direct"), "positions").alias("direct_positions"),
            F.sum("positions").alias("subtree_positions"),
        )
    )
    return (
        ancestors.groupBy("cyear", "ancestor_code")
        .agg(count("*").alias("subtree_orgs"), bool_or(is_self_path).alias("on_file"))
        .filter("on_file")
        .drop("on_file")
        .join(headcounts, ["cyear", "ancestor_code"], "left")
        .fillna(0, ["direct_positions", "subtree_positions"])
        .withColumnRenamed("ancestor_code", "org_code")
    )
