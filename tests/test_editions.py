"""Test atomic replacement and rollback of the seven census tables."""

from pathlib import Path

import pytest

from musterbook.plans.census import Census
from musterbook.publishing import tables
from musterbook.publishing.editions import (
    publication_history,
    publish_edition,
    republish_as_one_unit,
    roll_back_publication,
)
from musterbook.publishing.manifests import EditionError, ManifestStore
from musterbook.publishing.publication import CENSUS_TABLES, open_publication
from musterbook.publishing.runs import append_census_year, publish_all_years
from musterbook.reports.funding import yearly_fte_totals
from musterbook.session import map_concurrently
from musterbook.sources.layout import LayoutError
from tests.support import make_funded_warehouse, values


def expected_table_years(*years):
    return {(name, year): 1 for name in CENSUS_TABLES for year in years}


def get_table_years(summary_df):
    return values(summary_df, "output_name", "cyear")


def test_rebuild_failure_at_any_step_preserves_previous_edition(spark, tmp_path):
    target = str(tmp_path / "target")
    new_source = make_funded_warehouse(2018).write(tmp_path / "later")
    initial_summary_df = republish_as_one_unit(
        spark, make_funded_warehouse(2017).write(tmp_path / "first"), target
    )
    assert get_table_years(initial_summary_df) == expected_table_years(2017)
    rebuilt_census = Census(spark, new_source)
    publish_edition(rebuilt_census, str(tmp_path / "elsewhere"))

    def publish_with_failure(failure_index: int) -> None:
        class FailingCensus(Census):
            def table(self, name):
                if name in CENSUS_TABLES[failure_index:]:
                    raise ConnectionError
                return rebuilt_census.table(name)

            def years(self, name):
                raise ConnectionError

        with pytest.raises(ConnectionError):
            publish_edition(FailingCensus(spark, new_source), target)

    map_concurrently(spark, publish_with_failure, range(1, 8))
    assert values(open_publication(spark, target).summary()) == values(
        initial_summary_df
    )
    assert values(publication_history(spark, target), "state") == {
        "current": 1,
        "unfinished": 7,
    }
    with pytest.raises(EditionError, match="no earlier edition"):
        roll_back_publication(spark, target)


def test_editions_supersede_unversioned_tables_and_roll_back_in_reverse_order(
    spark, tmp_path
):
    target = str(tmp_path / "target")
    publish_all_years(
        spark, make_funded_warehouse(2015).write(tmp_path / "plain"), target
    )
    republish_as_one_unit(
        spark, make_funded_warehouse(2016, 2017).write(tmp_path / "rebuilt"), target
    )
    snapshot = open_publication(spark, target)
    existing_files = set(Path(target).rglob("*.parquet"))

    corrected_source = (
        make_funded_warehouse(2017)
        .appoint(3, "c", cyear=2017)
        .write(tmp_path / "corrected")
    )
    assert get_table_years(
        append_census_year(spark, corrected_source, target)
    ) == expected_table_years(2016, 2017)
    assert values(
        open_publication(spark, target).read("person_position_job"), "cyear"
    ) == {2016: 2, 2017: 3}
    assert values(snapshot.read("person_position_job"), "cyear") == {2016: 2, 2017: 2}
    assert values(yearly_fte_totals(spark, target), "cyear", "fyaffte") == {
        (2016, 1): 1,
        (2017, 1): 1,
    }
    new_files = set(Path(target).rglob("*.parquet")) - existing_files
    assert all(file.exists() for file in existing_files) and not any(
        "cyear=2016" in file.parts for file in new_files
    )
    with pytest.raises(EditionError, match="has editions"):
        tables.academic_detail(spark, corrected_source, target)

    assert values(roll_back_publication(spark, target)) == values(snapshot.summary())
    assert set(
        values(publication_history(spark, target), "edition", "action", "state")
    ) == {
        (1, "adopt", "restorable"),
        (2, "rebuild", "withdrawn"),
        (3, "append", "withdrawn"),
        (4, "roll_back", "current"),
    }
    assert get_table_years(
        roll_back_publication(spark, target)
    ) == expected_table_years(2015)
    assert (
        open_publication(spark, target, edition=3).read("academic_detail").count() == 3
    )
    with pytest.raises(EditionError, match="no edition 9"):
        open_publication(spark, target, edition=9)


def test_rejects_conflicting_commit_on_same_base_edition(spark, tmp_path):
    store = ManifestStore(spark, str(tmp_path))
    base_manifest = store.commit(None, "rebuild", {"generations/a": [2017]}, None)
    committed_manifest = store.commit(
        base_manifest, "rebuild", {"generations/b": [2018]}, base_manifest.edition
    )
    with pytest.raises(EditionError, match="Another run"):
        store.commit(
            base_manifest, "rebuild", {"generations/c": [2018]}, base_manifest.edition
        )
    (tmp_path / "editions/.draft-of-a-stopped-run").write_text("{")
    assert store.current() == committed_manifest
    with pytest.raises(LayoutError, match="generations/b/academic_detail"):
        open_publication(spark, str(tmp_path)).read("academic_detail")
