"""Build the position table: one row per appointment, with rank, org placement, category and reporting flags.

``enrich_positions`` performs all source joins. The other steps use per-year or per-person aggregates,
so they scan their input more than once and should be given a materialized table. Per-person aggregates
can be computed before the personal details are joined. Both joins then share one shuffle, so positions
are never shuffled with their full set of columns.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    least,
    lit,
    sequence,
    when,
)

from musterbook import codes
from musterbook.functions.appointments import (
    employee_category,
    is_continuing,
    is_regular,
    is_reportable,
    is_salaried,
    is_within_term,
)
from musterbook.functions.logic import null_to_false, binary_flag, recode, yes_no_flag
from musterbook.functions.measures import PERCENT_TYPE
from musterbook.functions.ranks import (
    appointment_rank,
    rank_from_code,
    rank_from_job_title,
    reported_rank,
)
from musterbook.operators.joins import (
    skew_safe_join,
    lookup_join,
    splittable_join,
    with_year_summary,
)
from musterbook.operators.selection import (
    Criterion,
    cascade_select,
    filter_to_group_min,
)
from musterbook.plans.additional import get_faculty_slots
from musterbook.plans.hierarchy import with_placement
from musterbook.plans.layouts import PLACEMENT
from musterbook.plans.records import with_person
from musterbook.rules import Rules
from musterbook.sources.extracts import Extracts
from musterbook.sources.schemas import APPOINTMENT_KEY, PERSON_KEY

_PERSON_CLASS_KEY = (*PERSON_KEY, "emp_cat_cd_1")

RANK_COLUMNS = (
    "fac_rnk",
    "derived_rank",
    "derived_rank_rev",
    "rank_name",
    "employee_category",
)
WORKING_TIME_COLUMNS = ("cul",)
SELECTION_COLUMNS = (
    "fac_staff",
    "pos_num",
    "deterfac",
    "fac_staf_pos_flag",
    "ipeds_flag",
)
CRITERIA_INPUTS = (
    *_PERSON_CLASS_KEY,
    "pers_nbr",
    "temp_on_call",
    "ltd",
    "emp_status_cd",
    "anl_sal",
    "capc_util_lvl",
    "pay_scale_lvl_cd",
    "org_cd",
    "prim_asgn_end_date",
    "start_date",
)

# Maps each step's output columns to the joined columns it requires.
STEP_INPUTS = {
    RANK_COLUMNS: (
        "cyear",
        "job_cd",
        "job_ttl",
        "fac_rnk_cd",
        "derived_rnk_bc",
        "emp_cat_cd",
        "status_cd",
    ),
    WORKING_TIME_COLUMNS: (*_PERSON_CLASS_KEY, "capc_util_lvl", "org_cd", "ties"),
    SELECTION_COLUMNS: (*CRITERIA_INPUTS, "ties"),
}


def select_additional_ranks(extracts: Extracts, rules: Rules) -> DataFrame:
    """Return ``derived_rnk_bc`` for each appointment's top-priority additional assignments, counted in ``ties``."""
    slots = get_faculty_slots(extracts.snapshot("fas_assignment"))
    if rules.highest_rank_counts:
        return slots.groupBy(*APPOINTMENT_KEY).agg(
            F.max("derived_rnk_bc").alias("derived_rnk_bc"), lit(1).alias("ties")
        )
    return filter_to_group_min(slots, APPOINTMENT_KEY, "seq").drop("seq")


def with_additional_rank(records: DataFrame, ranks: DataFrame) -> DataFrame:
    """Join the materialized output of ``select_additional_ranks``, producing one row per matching rank."""
    return skew_safe_join(records, ranks, APPOINTMENT_KEY)


def with_unit(ranked_records: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Add the owning unit to records already joined to their additional rank.

    Tied additional ranks and conflicting placements both duplicate a record; ``copies`` holds the fan-out factor.
    """
    hierarchy_with_counts = hierarchy.withColumn(
        "placements", count("*").over(Window.partitionBy("cyear", "org_code"))
    )
    joined = with_placement(
        ranked_records, hierarchy_with_counts, "org_cd", [*PLACEMENT, "placements"]
    )
    copy_count = coalesce("ties", lit(1)) * coalesce("placements", lit(1))
    return joined.withColumn("copies", copy_count).drop("ties", "placements")


def enrich_positions(
    records: DataFrame, extracts: Extracts, hierarchy: DataFrame, ranks: DataFrame
) -> DataFrame:
    """Add the additional rank, person attributes and owning unit to appointment records."""
    return with_unit(
        with_person(with_additional_rank(records, ranks), extracts), hierarchy
    )


def population_flags(rules: Rules, as_of_date: Column) -> dict[str, Column]:
    """Return the census filters as flag columns for the all-employee table. ``active`` is 'Y' or null."""
    return {
        "active": when(isnotnull("emp_status_cd"), "Y"),
        "primasgndtfilter": yes_no_flag(is_within_term(rules, as_of_date)),
        "salaryflag": yes_no_flag(is_salaried()),
    }


def with_job_rank(positions: DataFrame) -> DataFrame:
    """Add ``fac_rnk`` from the job's rank code, or from its title in a year where no position has a code."""
    rank = when(col("coded") > 0, rank_from_code("fac_rnk_cd")).otherwise(
        rank_from_job_title("job_ttl")
    )
    return (
        with_year_summary(positions, coded=count("fac_rnk_cd"))
        .withColumn("fac_rnk", rank)
        .drop("coded")
    )


def with_rank_and_category(positions: DataFrame, rules: Rules) -> DataFrame:
    """Add ``RANK_COLUMNS``."""
    return with_category(with_job_rank(positions), rules)


def with_category(positions: DataFrame, rules: Rules) -> DataFrame:
    """Add the remaining ``RANK_COLUMNS`` to positions that already have ``fac_rnk``.

    ``derived_rank`` is based on the selected additional assignment's stated rank, and ``derived_rank_rev`` on
    its conferred rank. An assignment is selected only if those ranks match, so the two columns are equal.
    """
    rank = appointment_rank(rules)
    ranked = positions.withColumns({"derived_rank": rank, "derived_rank_rev": rank})
    return ranked.withColumns(
        {
            "rank_name": recode(reported_rank(), codes.RANK_NAMES),
            "employee_category": employee_category(rules),
        }
    )


def compute_class_totals(
    positions: DataFrame, weight_column: str | None = None
) -> DataFrame:
    """Compute the total percent of full time (``cul``) and the row count per person and employee class.

    Working time is divided by ``copies`` so that rank and unit join fan-out does not double-count it.
    ``weight_column`` optionally names an int column with the number of identical positions each row represents.
    """
    weight = lit(1) if weight_column is None else col(weight_column)
    working_time = col("capc_util_lvl") / col("copies") * weight
    return (
        positions.dropna(subset="pers_id")
        .groupBy(*_PERSON_CLASS_KEY)
        .agg(
            F.sum(working_time).cast(PERCENT_TYPE).alias("cul"),
            F.sum(weight).alias("rows"),
        )
    )


def with_working_time(positions: DataFrame, class_totals: DataFrame) -> DataFrame:
    """Left join the output of ``compute_class_totals`` to positions on person and employee class."""
    return splittable_join(
        positions, class_totals, PERSON_KEY, "left", also_on=["emp_cat_cd_1"]
    )


def with_tie_duplicates(positions: DataFrame, weight_column: str) -> DataFrame:
    """Emit rows with a weight above 1 twice, which is enough for ``select_primary_positions`` to detect a tie."""
    return positions.withColumn(
        "_copy", explode(sequence(lit(1), least(weight_column, lit(2))))
    ).drop("_copy")


def selection_candidates(positions: DataFrame, tenure_orgs: DataFrame) -> DataFrame:
    """Return faculty and staff positions with a non-null person ID, adding their org's ``grants_tenure`` flag."""
    candidates = positions.filter(_is_faculty_or_staff()).dropna(subset="pers_id")
    return lookup_join(
        candidates, tenure_orgs.withColumn("grants_tenure", lit(True)), ["org_cd"]
    )


def selection_criteria(rules: Rules) -> list[Criterion]:
    """Return the primary position criteria in priority order. Their names are published in ``deterfac``."""
    criteria = [
        Criterion(
            "LTDTempexlusion",
            null_to_false(
                is_reportable() if rules.leave_loses_selection else is_regular()
            ),
        ),
        Criterion("Acad", col("emp_cat_cd_1") == codes.ACADEMIC_CLASS),
        Criterion("paid", null_to_false(is_salaried())),
        Criterion("capc_util_lvl", col("capc_util_lvl")),
        Criterion("pay_scale_lvl_cd", col("pay_scale_lvl_cd")),
        Criterion("acadunit", isnotnull("grants_tenure")),
        Criterion("ContEndDate", null_to_false(is_continuing())),
        Criterion("start_date", col("start_date"), lowest_wins=True),
        Criterion("pers_nbr", col("pers_nbr"), lowest_wins=True),
    ]
    criteria_by_name = {criterion.name: criterion for criterion in criteria}
    return [criteria_by_name[name] for name in rules.selection_order]


def select_primary_positions(
    positions: DataFrame, tenure_orgs: DataFrame, rules: Rules
) -> DataFrame:
    """Select each person's primary faculty or staff appointment for reporting; see ``cascade_select``."""
    return cascade_select(
        selection_candidates(positions, tenure_orgs),
        PERSON_KEY,
        selection_criteria(rules),
        "pers_nbr",
    )


def with_reporting_flags(
    positions: DataFrame, class_totals: DataFrame, primary_positions: DataFrame
) -> DataFrame:
    """Add ``cul`` and ``SELECTION_COLUMNS`` from ``compute_class_totals`` and ``select_primary_positions``.

    The two narrow aggregates are joined first. Positions already partitioned by person are not reshuffled.
    """
    is_eligible = _is_faculty_or_staff()
    person_window = Window.partitionBy(*PERSON_KEY)
    position_count = when(
        is_eligible, F.sum(when(is_eligible, col("rows"))).over(person_window)
    ).otherwise(col("rows"))
    summary = class_totals.withColumn("pos_num", position_count).join(
        primary_positions, list(PERSON_KEY), "left"
    )
    is_primary = is_eligible & (col("pers_nbr") == col("winner"))
    return with_working_time(positions, summary).withColumns(
        {
            "fac_staff": yes_no_flag(is_eligible),
            "deterfac": when(is_primary, col("decided_by")),
            "fac_staf_pos_flag": binary_flag(is_primary),
            "ipeds_flag": yes_no_flag(is_primary & is_reportable()),
        }
    )


def _is_faculty_or_staff() -> Column:
    return col("emp_cat_cd_1").isin(codes.ACADEMIC_CLASS, codes.STAFF_CLASS)
