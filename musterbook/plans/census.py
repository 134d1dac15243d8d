"""How the published tables derive from the extracts and from one another."""

from collections.abc import Callable, Collection, Iterable
from dataclasses import replace
from functools import cached_property, partial, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from musterbook import codes
from musterbook.functions.appointments import is_census_eligible
from musterbook.functions.dates import MonthDay
from musterbook.functions.demographics import DEMOGRAPHIC_COLUMNS, demographic_columns
from musterbook.operators.joins import lookup_join
from musterbook.plans import funding, positions
from musterbook.plans.academic import ACADEMIC_INPUTS, build_academic_table
from musterbook.plans.categories import decode_categories
from musterbook.plans.hierarchy import merge_hierarchy_sources, tenure_granting_orgs
from musterbook.plans.layouts import DETAILED_LAYOUTS, LAYOUTS
from musterbook.plans.records import (
    build_appointment_records,
    repeated_people,
    with_degree,
    with_personal_details,
    with_status_name,
)
from musterbook.plans.relations import (
    RELATION_INPUTS,
    build_org_relations,
    build_legacy_org_relations,
)
from musterbook.rules import CURRENT, Rules
from musterbook.session import run_concurrently
from musterbook.sources.calendars import Calendar
from musterbook.sources.extracts import Extracts
from musterbook.sources.layout import conform_to_layout
from musterbook.sources.schemas import PERSON_KEY
from musterbook.sources.scratch import materialize
from musterbook.sources.yearly_table import PARQUET_OPTIONS


def _reusable(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Answer a ``Census`` method from the stored table of the same name, if there is one."""

    @wraps(build)
    def stored_or_built(census: "Census", *columns: str) -> DataFrame:
        stored = census.stored.get(build.__name__)
        return (
            build(census, *columns)
            if stored is None
            else stored.select(*dict.fromkeys(columns or ["*"]))
        )

    return stored_or_built


class Census:
    """The tables of one folder of extracts under one set of rules, for all years in one plan.

    There is a method for each published table. Those that involve positions join the appointments'
    records at once and keep the result in the shared folder; everything after that stays lazy.
    Tables entered in ``stored`` are read from there instead of being computed again.

    ``day`` decides which rows are in force and which terms have ended; hire windows, ages and horizons keep
    their dates. A ``calendar`` gives each year a day and an org extract of its own, in place of ``years`` and
    ``day``. ``detailed`` positions also have ``emp_status_nm`` and ``derived_rank``.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        years: Iterable[int] | None = None,
        rules: Rules = CURRENT,
        day: MonthDay = codes.CENSUS_DAY,
        detailed: bool = False,
        calendar: Calendar | None = None,
    ):
        self.extracts = Extracts(spark, source, years, day, calendar=calendar)
        self.rules = rules
        self.detailed = detailed
        self.layouts = DETAILED_LAYOUTS if detailed else LAYOUTS
        self.stored: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """A published table by name, in its declared layout."""
        return conform_to_layout(
            self.stored[name] if name in self.stored else getattr(self, name)(),
            self.layouts[name],
        )

    def years(self, name: str) -> list[int]:
        """The years for which this census decides a table's rows.

        A delivery may bring the catalogs of all years, so only its assignments say which years it is for.
        """
        return self.extracts.years_in(
            "job_catalog"
            if name == "employee_category_decode"
            else "primary_assignment"
        )

    @cached_property
    def hierarchy(self) -> DataFrame:
        """The org hierarchy, stored so that its size is known before it is broadcast."""
        sources = self.extracts.table("org_level"), self.extracts.table("org_master")
        return materialize(
            merge_hierarchy_sources(*sources, self.rules.distinct_placements),
            "hierarchy",
        )

    @cached_property
    def additional_ranks(self) -> DataFrame:
        """The additional rank that counts for each appointment, stored because joining it reads it twice."""
        return materialize(
            positions.select_additional_ranks(self.extracts, self.rules), "ranks"
        )

    def tenure_orgs(self) -> DataFrame:
        """The orgs that grant tenure today, also when only earlier years are built."""
        return tenure_granting_orgs(self.extracts.all_years("org_master"))

    def population(self) -> DataFrame:
        """The records of the appointments that count in the census."""
        counts = is_census_eligible(self.rules, self.extracts.as_of())
        counted = build_appointment_records(self.extracts, self.rules).filter(counts)
        return with_status_name(counted, self.extracts) if self.detailed else counted

    def everyone(self) -> DataFrame:
        """The records of all appointments on file, with the census filters as flags."""
        flags = positions.population_flags(self.rules, self.extracts.as_of())
        return build_appointment_records(self.extracts, self.rules).withColumns(flags)

    @_reusable
    def person_position_job(self, *columns: str) -> DataFrame:
        """Census appointments with person, job, pay, rank and unit. Naming columns skips work for the rest."""
        return self._positions(
            self.population, columns or self.layouts["person_position_job"]
        )

    def class_positions(self, employee_class: str, *columns: str) -> DataFrame:
        """The named columns of one employee class's positions, leaving the other classes out as early as possible.

        Other classes matter to the choice of a person's reported position, and where they have a rank code.
        """
        in_class = col("emp_cat_cd_1") == employee_class
        columns = ("emp_cat_cd_1", *columns)
        if "person_position_job" in self.stored or set(columns) & set(
            positions.SELECTION_COLUMNS
        ):
            return self.person_position_job(*columns).filter(in_class)
        matters = in_class | isnotnull("fac_rnk_cd")
        return self._positions(
            lambda: self.population().filter(matters), columns
        ).filter(in_class)

    @_reusable
    def all_employee_positions(self, *columns: str) -> DataFrame:
        """Positions of everyone on file, with the census filters as flags instead."""
        return self._positions(
            self.everyone, columns or self.layouts["all_employee_positions"]
        )

    @_reusable
    def fund_shares(self) -> DataFrame:
        """Each paid appointment's funding per fund."""
        return funding.appointment_fund_shares(self.extracts)

    def store_fund_shares(self) -> None:
        """Compute the fund shares now and keep them in the shared folder, unless that was done before."""
        if "fund_shares" not in self.stored:
            self.stored["fund_shares"] = materialize(
                self.fund_shares(), "fund_shares", **PARQUET_OPTIONS
            )

    @_reusable
    def cost_fund_distribution(self) -> DataFrame:
        """The funding lines of salaried census positions."""
        return self._funded(
            self._beside_fund_shares(self.person_position_job, *funding.FUNDING_INPUTS),
            self.rules,
        )

    def academic_detail(self) -> DataFrame:
        """Paid academic positions."""
        return build_academic_table(
            self.class_positions(codes.ACADEMIC_CLASS, *ACADEMIC_INPUTS), self.rules
        )

    def nonacademic_fte_detail(self, *position_columns: str) -> DataFrame:
        """Support staff FTE by account and source of funds, with any further columns of the position."""
        columns = (*funding.STAFF_DETAIL_INPUTS, *position_columns)
        staff = self._beside_fund_shares(
            self.class_positions, codes.STAFF_CLASS, *columns
        )
        return funding.build_staff_detail(self._funded(staff, self.rules), self.rules)

    def academic_fte_by_fund_unit(self) -> DataFrame:
        """Academic and graduate FTE per appointment, paying unit and fund group."""
        return funding.fte_by_fund_unit(
            self.cost_fund_distribution().filter(~funding.is_support_staff())
        )

    def nonacademic_fte_by_fund_unit(self) -> DataFrame:
        """Support staff FTE per appointment, paying unit and fund group."""
        return funding.fte_by_fund_unit(
            self.cost_fund_distribution().filter(funding.is_support_staff())
        )

    @_reusable
    def employee_org_relation(self) -> DataFrame:
        """The orgs that own, grant tenure to, supervise or pay each census appointment."""
        held = self._beside_fund_shares(
            self.person_position_job, *RELATION_INPUTS, *funding.FUNDING_INPUTS
        )
        if self.rules.relate_all_on_file:
            return build_legacy_org_relations(
                held, self.fund_shares(), self.extracts, self.hierarchy
            )
        funded = self.stored.get("cost_fund_distribution")
        if funded is None:
            funded = self._funded(held, self.rules)
        return build_org_relations(held, funded, self.extracts, self.hierarchy)

    def all_employee_org_relation(self) -> DataFrame:
        """The same relations for everyone on file, with the fund group of each paying fund."""
        held = self._beside_fund_shares(
            self.all_employee_positions, *RELATION_INPUTS, *funding.FUNDING_INPUTS
        )
        funded = self._funded(held, replace(self.rules, fund_regular_only=False))
        return build_org_relations(
            held, funded, self.extracts, self.hierarchy, ["fund", "fund_grp_cd"]
        )

    def employee_category_decode(self) -> DataFrame:
        """The lookup table of employee category codes."""
        return decode_categories(self.extracts.table("job_catalog"))

    def _positions(
        self, records: Callable[[], DataFrame], columns: Collection[str]
    ) -> DataFrame:
        """Run the steps that ``columns`` call for, storing only what those steps and the caller read."""

        def wanted(outputs: Collection[str]) -> bool:
            return any(column in outputs for column in columns)

        inputs = {
            column
            for outputs, read in positions.STEP_INPUTS.items()
            if wanted(outputs)
            for column in read
        }

        def store(joined: DataFrame) -> DataFrame:
            kept = [
                column
                for column in joined.columns
                if column in inputs or column in columns
            ]
            return materialize(joined.selectExpr(*kept), "positions", **PARQUET_OPTIONS)

        def ranked(stored: DataFrame) -> DataFrame:
            return (
                positions.with_job_rank(stored)
                if wanted(positions.RANK_COLUMNS)
                else stored
            )

        def described(joined: DataFrame) -> DataFrame:
            return (
                joined.withColumns(demographic_columns(self.rules))
                if wanted(DEMOGRAPHIC_COLUMNS)
                else joined
            )

        def classified(joined: DataFrame) -> DataFrame:
            return (
                positions.with_category(joined, self.rules)
                if wanted(positions.RANK_COLUMNS)
                else joined
            )

        spark = self.extracts.spark
        appointments, hierarchy, ranks = run_concurrently(
            spark, records, lambda: self.hierarchy, lambda: self.additional_ranks
        )
        if wanted((*positions.SELECTION_COLUMNS, *positions.WORKING_TIME_COLUMNS)):
            held, repeated = run_concurrently(
                spark,
                lambda: store(positions.with_additional_rank(appointments, ranks)),
                lambda: materialize(repeated_people(self.extracts), "repeated_people"),
            )
            weighted = lookup_join(
                positions.with_unit(held, hierarchy), repeated, PERSON_KEY
            ).fillna({"person_rows": 1})
            totals = positions.compute_class_totals(weighted, "person_rows")
            # Each join is followed by a share of the derived columns. All after the last are too much code to compile.
            rows = described(with_personal_details(ranked(held), self.extracts))
            rows = classified(with_degree(rows, self.extracts))
            if wanted(positions.SELECTION_COLUMNS):
                rivals = positions.with_tie_duplicates(weighted, "person_rows")
                choices = positions.select_primary_positions(
                    rivals, self.tenure_orgs(), self.rules
                )
                rows = positions.with_reporting_flags(rows, totals, choices)
            else:
                rows = positions.with_working_time(rows, totals)
            rows = positions.with_unit(rows, hierarchy)
        else:
            held = store(
                described(
                    positions.enrich_positions(
                        appointments, self.extracts, hierarchy, ranks
                    )
                )
            )
            rows = classified(ranked(held))
        return rows.selectExpr(*dict.fromkeys(columns))

    def _beside_fund_shares(
        self, build_positions: Callable[..., DataFrame], *arguments: str
    ) -> DataFrame:
        """Build positions while the fund shares, which do not depend on them, are being stored."""
        return run_concurrently(
            self.extracts.spark,
            partial(build_positions, *arguments),
            self.store_fund_shares,
        )[0]

    def _funded(self, held: DataFrame, rules: Rules) -> DataFrame:
        return funding.build_funded_positions(
            self.fund_shares(), held, self.hierarchy, rules
        )
