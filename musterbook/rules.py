"""Business rules that have changed over time, passed to every plan as configuration.

``CURRENT`` is used for current publications. ``LEGACY`` reproduces earlier publications.
Use ``dataclasses.replace`` to override individual rules and study the effect of a single change.
"""

from dataclasses import dataclass

from musterbook import codes

_TIE_BREAKERS = (
    "paid",
    "capc_util_lvl",
    "pay_scale_lvl_cd",
    "acadunit",
    "ContEndDate",
    "start_date",
    "pers_nbr",
)


@dataclass(frozen=True)
class Rules:
    """A consistent set of census business rules.

    Attributes:
        no_position_never_ends: include appointments without a position even after their contract end date.
        return_ends_disability: clear the long-term disability flag when a later status is active.
        highest_rank_counts: use the highest rank held instead of prioritising the primary job's rank.
        fixed_term_faculty_codes: category codes eligible as fixed-term faculty; None allows any code.
        age_day: month and day of the census year used as the reference date for age.
        days_per_year: divisor that converts age in days to years.
        unknown_ethnicity: default code published when race is missing.
        name_needs_first_name: publish a null name when the first name is missing.
        selection_order: sort criteria for selecting a person's reported position, in priority order.
        leave_loses_selection: give positions on leave the same selection priority as temporary ones.
        non_academic_assignment_types: assignment types excluded from the academic table.
        pay_code_by_class: assign separate pay codes to the extension and laboratory classes.
        whole_year_age_bands: use whole-year upper bounds for age bands, so age 39.5 matches no band.
        far_vesting_is_none: publish null for a sentinel vesting date that means "never".
        fund_regular_only: exclude temporary and long-term disability appointments from funding.
        staff_group_by_unit_letter: derive the staff group from the category's second character.
        relate_all_on_file: in org relations, include unsalaried appointments' payers and the
            reporting lines of appointments outside the census, but exclude unidentified people.
        distinct_placements: deduplicate source hierarchy rows so they do not fan out the org's positions.
    """

    no_position_never_ends: bool = True
    return_ends_disability: bool = True
    highest_rank_counts: bool = False
    fixed_term_faculty_codes: tuple[str, ...] | None = codes.FIXED_TERM_FACULTY_CODES
    age_day: tuple[int, int] = (7, 1)
    days_per_year: float = 365.25
    unknown_ethnicity: str | None = None
    name_needs_first_name: bool = False
    selection_order: tuple[str, ...] = ("LTDTempexlusion", "Acad", *_TIE_BREAKERS)
    leave_loses_selection: bool = True
    non_academic_assignment_types: tuple[str, ...] = ()
    pay_code_by_class: bool = True
    whole_year_age_bands: bool = False
    far_vesting_is_none: bool = True
    fund_regular_only: bool = True
    staff_group_by_unit_letter: bool = False
    relate_all_on_file: bool = False
    distinct_placements: bool = False


CURRENT = Rules()

LEGACY = Rules(
    no_position_never_ends=False,
    return_ends_disability=False,
    highest_rank_counts=True,
    fixed_term_faculty_codes=None,
    age_day=codes.CENSUS_DAY,
    days_per_year=365.0,
    unknown_ethnicity="5",
    name_needs_first_name=True,
    selection_order=("Acad", "LTDTempexlusion", *_TIE_BREAKERS),
    leave_loses_selection=False,
    non_academic_assignment_types=("4",),
    pay_code_by_class=False,
    whole_year_age_bands=True,
    far_vesting_is_none=False,
    fund_regular_only=False,
    staff_group_by_unit_letter=True,
    relate_all_on_file=True,
)
