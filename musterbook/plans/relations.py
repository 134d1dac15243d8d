"""Build appointment-to-org relations, flagged by role."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    col,
    collect_list,
    collect_set,
    inline,
    inline_outer,
    lit,
    struct,
    when,
)

from musterbook import codes
from musterbook.functions.logic import first_match, binary_flag
from musterbook.operators.joins import should_repartition_by_key, splittable_join
from musterbook.operators.reshape import pivot_role_flags
from musterbook.operators.selection import union_all
from musterbook.plans.additional import unpivot_org_columns
from musterbook.plans.hierarchy import with_placement
from musterbook.plans.layouts import PLACEMENT, ROLES
from musterbook.sources.extracts import Extracts
from musterbook.sources.schemas import APPOINTMENT_KEY

_HOLDER_KEY = (*APPOINTMENT_KEY, "pers_id")
_RELATION_KEY = (*_HOLDER_KEY, "org_cd")

# Appointment-level roles, which apply to every holder of the appointment.
_SHARED_ROLES = ("also_reports_to_org", "payer_org")

# Position columns required to build the relations.
RELATION_INPUTS = (*_RELATION_KEY, "tenure_cont_grant_dept")


def build_org_relations(
    positions: DataFrame,
    funding: DataFrame,
    extracts: Extracts,
    hierarchy: DataFrame,
    fund_columns: Sequence[str] = ("fund",),
) -> DataFrame:
    """Return one row per appointment, holder and org, flagged by role; a paying org has one row per fund.

    ``funding`` contains the positions' funding lines. Orgs missing from the hierarchy are dropped.
    """
    position_entries = _owner_and_tenure_entries(positions)
    reporting_lines = _reporting_line_entries(extracts)
    payments = _payer_entries(funding, fund_columns)
    # The fund master bounds the payments per position, so skip computing them just for this check.
    if should_repartition_by_key(
        union_all([position_entries, reporting_lines]), APPOINTMENT_KEY
    ):
        holder_entries = _aggregate_and_explode_holders(
            union_all([position_entries, reporting_lines, payments]),
            _collect_holders("owner_org"),
        )
    else:
        holder_entries = union_all(
            [
                position_entries,
                _join_holders(
                    _sum_weights(union_all([reporting_lines, payments])), positions
                ),
            ]
        )
    return _flag_roles(holder_entries, hierarchy, fund_columns)


def build_legacy_org_relations(
    positions: DataFrame,
    fund_shares: DataFrame,
    extracts: Extracts,
    hierarchy: DataFrame,
) -> DataFrame:
    """Build the legacy version of the ``build_org_relations`` output.

    Includes paying orgs regardless of salary, and reporting lines of appointments outside the census.
    Rows with a null ``pers_id`` are dropped, and ``wt_pct`` is 0 for non-paying orgs.
    """
    position_entries = _owner_and_tenure_entries(positions)
    reporting_lines = _reporting_line_entries(extracts)
    payments = _payer_entries(fund_shares, ["fund"])
    crosswalk_entries = extracts.table("crosswalk").select(
        *_HOLDER_KEY, lit("on_file").alias("role")
    )
    entries = union_all(
        [position_entries, crosswalk_entries, reporting_lines, payments]
    )
    if should_repartition_by_key(entries, APPOINTMENT_KEY):
        is_reporting_line = col("role") == "also_reports_to_org"
        position_holders = _collect_holders("owner_org")
        crosswalk_holders = _collect_holders("on_file")
        has_reporting_line = bool_or(is_reporting_line).over(
            Window.partitionBy(*APPOINTMENT_KEY, "org_cd")
        )
        holder_entries = _aggregate_and_explode_holders(
            entries,
            first_match(
                [
                    (is_reporting_line, crosswalk_holders),
                    (
                        has_reporting_line,
                        array_union(position_holders, crosswalk_holders),
                    ),
                ],
                position_holders,
            ),
        )
    else:
        reporting_lines = _join_holders(reporting_lines.distinct(), crosswalk_entries)
        payments = _sum_weights(payments)
        reporting_line_payments = splittable_join(
            reporting_lines.drop("role"), payments, [*APPOINTMENT_KEY, "org_cd"]
        )
        holder_entries = union_all(
            [
                position_entries,
                reporting_lines,
                _join_holders(payments, positions)
                .unionByName(reporting_line_payments)
                .distinct(),
            ]
        )
    return (
        _flag_roles(holder_entries, hierarchy, ["fund"])
        .dropna(subset="pers_id")
        .fillna({"wt_pct": 0})
    )


def _to_role_entries(
    df: DataFrame, role: str, org_column: str, *extra_columns: str
) -> DataFrame:
    return df.select(
        *APPOINTMENT_KEY,
        lit(role).alias("role"),
        col(org_column).alias("org_cd"),
        *extra_columns,
    )


def _owner_and_tenure_entries(positions: DataFrame) -> DataFrame:
    """Return entries for each position's owning org, even if null, and its tenure org, if any."""
    tenure_entries = _to_role_entries(
        positions, "tenure_org", "tenure_cont_grant_dept", "pers_id"
    ).dropna(subset="org_cd")
    return union_all(
        [_to_role_entries(positions, "owner_org", "org_cd", "pers_id"), tenure_entries]
    )


def _reporting_line_entries(extracts: Extracts) -> DataFrame:
    return _to_role_entries(
        unpivot_org_columns(extracts.snapshot("fas_assignment")),
        "also_reports_to_org",
        "org_cd",
    )


def _payer_entries(funding: DataFrame, fund_columns: Sequence[str]) -> DataFrame:
    return _to_role_entries(funding, "payer_org", "org_cd_pay", *fund_columns, "wt_pct")


def _sum_weights(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*entries.drop("wt_pct").columns).agg(
        F.sum("wt_pct").alias("wt_pct")
    )


def _join_holders(entries: DataFrame, holders: DataFrame) -> DataFrame:
    """Join entries to each distinct ``pers_id`` of their appointment, dropping entries with no holder."""
    return splittable_join(
        holders.select(*_HOLDER_KEY).distinct(), entries, APPOINTMENT_KEY
    )


def _collect_holders(role: str) -> Column:
    """For each shared-role entry, collect the distinct person IDs from its appointment's ``role`` entries.

    Other entries get an empty array, which avoids copying the full holder list onto every holder's row.
    """
    non_shared_window = (
        Window.partitionBy(*APPOINTMENT_KEY)
        .orderBy("is_shared")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return collect_set(when(col("role") == role, struct("pers_id"))).over(
        non_shared_window
    )


def _aggregate_and_explode_holders(entries: DataFrame, holders: Column) -> DataFrame:
    """Sum weights and explode shared-role entries to one row per holder, using a single shuffle by appointment."""
    totals = _sum_weights(entries.repartition(*APPOINTMENT_KEY))
    flagged = totals.withColumn(
        "is_shared", binary_flag(col("role").isin(*_SHARED_ROLES))
    )
    totals_with_holders = flagged.withColumn(
        "people",
        when(col("is_shared") == 1, holders).otherwise(array(struct("pers_id"))),
    )
    return totals_with_holders.select(*totals.drop("pers_id").columns, inline("people"))


def _flag_roles(
    entries: DataFrame, hierarchy: DataFrame, fund_columns: Sequence[str]
) -> DataFrame:
    """Pivot entries into role flags per holder and org. The fund master bounds the size of each collected fund list."""
    funds = collect_list(
        when(col("role") == "payer_org", struct(*fund_columns, "wt_pct"))
    )
    relations = pivot_role_flags(
        entries.dropna(subset="org_cd"), _RELATION_KEY, ROLES, funds=funds
    )
    relations_by_fund = relations.select(
        *_RELATION_KEY,
        *ROLES,
        when(col("payer_org") == "Y", col("org_cd")).alias("payorg"),
        inline_outer("funds"),
        lit(codes.PERSONNEL_STRUCTURE).alias("structure_type"),
    )
    return with_placement(
        relations_by_fund, hierarchy, "org_cd", [*PLACEMENT, "org_type"], "inner"
    )
