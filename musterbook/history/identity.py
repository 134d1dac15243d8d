"""Identity resolution: cluster the person ids that belong to the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from musterbook.operators.graph import connected_components, build_shared_value_edges
from musterbook.operators.joins import splittable_join
from musterbook.sources.extracts import Extracts


def person_identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster person ids by shared appointments or tax ids, returning each with its cluster's minimum id and size.

    Connected components only runs on ids that share a value; the rest become singleton clusters.
    """
    extracts = Extracts(spark, source)
    crosswalk = extracts.table("crosswalk")
    people = extracts.table("person")
    edges = build_shared_value_edges(crosswalk, "pers_id", "pers_nbr").union(
        build_shared_value_edges(people, "pers_id", "ssn")
    )
    non_roots = connected_components(edges).toDF("pers_id", "cluster_id")
    cluster_sizes = non_roots.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    roots = cluster_sizes.withColumn("pers_id", col("cluster_id"))
    clustered = splittable_join(non_roots, cluster_sizes, ["cluster_id"]).unionByName(
        roots
    )

    all_person_ids = (
        crosswalk.select("pers_id").union(people.select("pers_id")).dropna().distinct()
    )
    return all_person_ids.join(clustered, "pers_id", "left").select(
        "pers_id",
        coalesce("cluster_id", "pers_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )
