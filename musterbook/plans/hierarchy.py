"""Org hierarchy: maps each org to its department and major unit per year."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from musterbook import codes
from musterbook.operators.joins import lookup_join
from musterbook.operators.selection import prioritised_union
from musterbook.plans.layouts import PLACEMENT

HIERARCHY_COLUMNS = (
    "cyear",
    "org_code",
    "org_full_name",
    "org_type",
    "mau_code",
    "mau_name",
    "dept_code",
    "dept_name",
)


def get_level_placements(
    org_level: DataFrame, structure_type: str = codes.PERSONNEL_STRUCTURE
) -> DataFrame:
    """Select one structure type from ``org_level``, the preferred source, which has unit codes and names."""
    return org_level.filter(col("structure_type") == structure_type).select(
        *HIERARCHY_COLUMNS
    )


def get_master_units(org_master: DataFrame) -> DataFrame:
    """Select the personnel structure from the org master, which has only the short codes of each org's units."""
    personnel_orgs = org_master.filter(col("struct_type") == codes.PERSONNEL_STRUCTURE)
    return personnel_orgs.withColumnsRenamed({"mau": "mau_code", "dept": "dept_code"})


def get_master_placements(org_master: DataFrame) -> DataFrame:
    """Return the org master's hierarchy, resolving unit names with a self-join on the short codes."""
    placements = get_master_units(org_master)
    for level, org_type in (("mau", codes.MAJOR_UNIT), ("dept", codes.DEPARTMENT)):
        unit_names = org_master.filter(col("org_type") == org_type).select(
            "cyear",
            col("org_ref_code").alias(f"{level}_code"),
            col("org_full_name").alias(f"{level}_name"),
        )
        placements = placements.join(unit_names, ["cyear", f"{level}_code"], "left")
    return placements.select(*HIERARCHY_COLUMNS)


def merge_hierarchy_sources(
    org_level: DataFrame, org_master: DataFrame, distinct: bool = False
) -> DataFrame:
    """Return ``org_level`` rows, falling back to the org master for missing orgs. Deduplicate if ``distinct`` is set."""
    merged = prioritised_union(
        [get_level_placements(org_level), get_master_placements(org_master)],
        ["cyear", "org_code"],
    )
    return merged.distinct() if distinct else merged


def with_placement(
    df: DataFrame,
    hierarchy: DataFrame,
    org_column: str,
    columns: Iterable[str] = PLACEMENT,
    how: str = "left",
) -> DataFrame:
    """Join hierarchy columns on year and ``org_column``; an org with multiple placements yields one row for each."""
    return lookup_join(
        df,
        hierarchy.select("cyear", col("org_code").alias(org_column), *columns),
        ["cyear", org_column],
        how,
    )


def tenure_granting_orgs(org_master: DataFrame) -> DataFrame:
    """Return the distinct ``org_cd`` values of tenure-granting orgs in the latest extract."""
    latest_year = org_master.agg(F.max("cyear").alias("cyear"))
    tenure_orgs = org_master.filter(col("tenure_org_flag") == "Y").join(
        latest_year, "cyear", "left_semi"
    )
    return tenure_orgs.select(col("org_code").alias("org_cd")).distinct()
