"""Unpivot the warehouse's numbered additional assignment columns and derive their ranks and orgs."""

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from musterbook import codes
from musterbook.functions.ranks import (
    conferred_rank,
    rank_from_assignment_name,
    rank_from_code,
)
from musterbook.operators.joins import with_year_summary
from musterbook.operators.reshape import (
    split_slot_name,
    unpivot_families,
    unpivot_groups,
)
from musterbook.sources.schemas import APPOINTMENT_KEY

_ORG_COLUMN = re.compile(r"prim_asgn_also_rpt_to_\d+|\w*_org_cd_\d+")
_VERSION_KEY = (*APPOINTMENT_KEY, "start_date", "end_date")

# Some extracts use the job catalog's name for the rank code columns.
_RANK_CODE_ALIAS = "fac_rnk_cd"


def unpivot_slots(assignments: DataFrame) -> DataFrame:
    """Unpivot to one row per non-empty slot, with one column per numbered family, excluding org columns."""
    non_org_cols = [
        name for name in assignments.columns if not _ORG_COLUMN.fullmatch(name)
    ]
    return unpivot_families(assignments, _VERSION_KEY, non_org_cols)


def unpivot_org_columns(assignments: DataFrame) -> DataFrame:
    """Unpivot non-null org columns to rows of ``org_column``, ``asgngrp`` (family), ``seq`` (slot) and ``org_cd``."""
    groups = {}
    for column in filter(_ORG_COLUMN.fullmatch, assignments.columns):
        family, slot = split_slot_name(column)
        groups[column] = {
            "asgngrp": lit(family).cast("string"),
            "seq": lit(slot).cast("int"),
            "org_cd": column,
        }
    return unpivot_groups(assignments, _VERSION_KEY, "org_column", groups).dropna(
        subset="org_cd"
    )


def derive_slot_ranks(assignments: DataFrame) -> DataFrame:
    """Derive each slot's stated rank (``derived_rnk``) and conferred rank (``derived_rnk_bc``).

    Falls back to assignment names only for extracts with no rank codes at all. Otherwise a missing code means no rank.
    """
    rank_input_cols = ["fas_rnk_cd", "fas_asgn_nm", "asgn_typ_cd"]
    slots = unpivot_slots(assignments)
    if _RANK_CODE_ALIAS in slots.columns:
        slots = slots.withColumn("fas_rnk_cd", coalesce("fas_rnk_cd", _RANK_CODE_ALIAS))
    populated_slots = slots.select(*_VERSION_KEY, "seq", *rank_input_cols).dropna(
        how="all", subset=rank_input_cols
    )
    rank_by_code = rank_from_code("fas_rnk_cd")
    rank_by_name = rank_from_assignment_name("fas_asgn_nm")
    return (
        with_year_summary(populated_slots, coded=count("fas_rnk_cd"))
        .withColumn(
            "derived_rnk", when(col("coded") > 0, rank_by_code).otherwise(rank_by_name)
        )
        .withColumn("derived_rnk_bc", conferred_rank())
        .drop("coded")
    )


def get_faculty_slots(assignments: DataFrame) -> DataFrame:
    """Return the slots that confer a rank above lecturer."""
    faculty_slots = derive_slot_ranks(assignments).filter(
        col("derived_rnk_bc") > codes.LECTURER
    )
    return faculty_slots.select(*APPOINTMENT_KEY, "seq", "derived_rnk_bc")
