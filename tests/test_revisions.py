"""Tests for row-level diffs between editions, the row loss threshold, and audits of exported data."""

from collections import Counter
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import lit

from musterbook.plans.census import Census
from musterbook.plans.layouts import LAYOUTS
from musterbook.publishing.editions import publish_edition, republish_as_one_unit
from musterbook.publishing.export import audit_delivery
from musterbook.publishing.manifests import EditionError, ManifestStore
from musterbook.publishing.publication import CENSUS_TABLES, open_publication
from musterbook.publishing.revisions import diff_rows, publication_changes
from musterbook.quality.reconcile import reconcile_publications
from musterbook.sources import destinations
from musterbook.sources.layout import LayoutError
from tests.support import make_funded_warehouse, values
from tests.test_export import RecordingDatabase


@pytest.fixture(scope="module")
def revised(spark, tmp_path_factory):
    """Publish two editions. The second updates a 2018 title and adds a person with a title too long to export."""
    base_dir = tmp_path_factory.mktemp("revised")
    target = str(base_dir / "census")
    publish_edition(
        Census(spark, make_funded_warehouse(2017, 2018).write(base_dir / "first")),
        target,
    )
    corrected = make_funded_warehouse(2018).appoint(3, "c", pos_ttl="x" * 300)
    corrected.rows["primary_assignment"][1]["pos_ttl"] = "Clerk"
    publish_edition(
        Census(spark, corrected.write(base_dir / "second")),
        target,
        keep_other_years=True,
        max_loss=0,
    )
    return target


def test_diff_rows_matches_multiset_difference(spark):
    rng = Random(0)
    schema = "cyear int, first string, `last.name` string"
    choices = [2017, 2018, None], [None, "", "a", "a,b"], [None, "", "a", "b"]
    new_rows, old_rows = (
        [tuple(map(rng.choice, choices)) for _ in range(90)] for _ in range(2)
    )
    deltas = Counter(new_rows)
    deltas.subtract(old_rows)
    new_df = spark.createDataFrame(new_rows, schema)
    old_df = spark.createDataFrame(old_rows, schema)
    assert values(diff_rows(new_df, old_df)) == {
        (*row, delta): 1 for row, delta in deltas.items() if delta
    }
    assert diff_rows(new_df, new_df).isEmpty()


def test_publication_changes_skips_shared_partitions(spark, revised, tmp_path):
    shared_files = {
        file: file.read_bytes()
        for file in Path(revised).glob("generations/*/*/cyear=2017/*.parquet")
    }
    assert shared_files
    try:
        for file, content in shared_files.items():
            file.write_bytes(
                bytes(len(content))
            )  # Corrupt the file so that any attempt to read it fails.
        counts = values(publication_changes(spark, revised, target=str(tmp_path)))
    finally:
        for file, content in shared_files.items():
            file.write_bytes(content)
    assert set(counts) == {
        ("person_position_job", 2018, 2, 1, 2),
        ("academic_detail", 2018, 1, 0, 1),
        ("employee_org_relation", 2018, 1, 0, 1),
    }
    position_changes_df = spark.read.parquet(
        f"{tmp_path}/changes/person_position_job"
    ).filter("pers_id = 'b'")
    assert values(position_changes_df, "pos_ttl", "row_change") == {
        (None, -1): 1,
        ("Clerk", 1): 1,
    }


def test_publication_changes_raises_on_missing_edition(spark, revised, tmp_path):
    with pytest.raises(EditionError, match="no editions"):
        publication_changes(spark, str(tmp_path))
    with pytest.raises(EditionError, match="no edition 7"):
        publication_changes(spark, revised, since=7)


def test_edition_exceeding_max_loss_is_rejected(spark, revised, tmp_path):
    truncated_source = make_funded_warehouse(2018).write(tmp_path)
    manifest_before = ManifestStore(spark, revised).current()
    with pytest.raises(
        EditionError, match="person_position_job in 2017 from 2 to 0"
    ) as exc_info:
        republish_as_one_unit(spark, truncated_source, revised, max_loss=0.5)
    assert "in 2018" not in str(exc_info.value)
    assert ManifestStore(spark, revised).current() == manifest_before
    with pytest.raises(ValueError, match="share"):
        republish_as_one_unit(spark, truncated_source, revised, max_loss=5)


def test_audit_detects_edits_that_preserve_totals(spark, revised, tmp_path):
    publication = open_publication(spark, revised)
    destination = destinations.FileDestination(spark, str(tmp_path), LAYOUTS)
    with pytest.raises(LayoutError, match="Missing"):
        audit_delivery(spark, revised, destination.folder)
    tables = {name: publication.read(name) for name in CENSUS_TABLES}
    tables["person_position_job"] = (
        tables["person_position_job"].filter("pers_id != 'c'").replace("Clerk", "Chief")
    )
    tables["cost_fund_distribution"] = tables["cost_fund_distribution"].union(
        tables["cost_fund_distribution"]
    )
    destination.replace_years(tables, [2017, 2018])
    assert set(values(audit_delivery(spark, revised, destination.folder))) == {
        ("person_position_job", 2018, 1, 1, 1),
        ("cost_fund_distribution", 2018, 2, 0, 2),
    }


def test_reconciles_publication_against_database_tables(
    spark, revised, tmp_path, monkeypatch
):
    first_edition = open_publication(spark, revised, edition=1)
    tables = {name: first_edition.read(name) for name in CENSUS_TABLES}
    tables["nonacademic_fte_by_fund_unit"] = tables[
        "nonacademic_fte_by_fund_unit"
    ].withColumn("fyaffte", lit(3))
    uppercase_tables = {
        name: df.toDF(*map(str.upper, df.columns)) for name, df in tables.items()
    }
    monkeypatch.setattr(
        destinations, "Database", lambda *_: RecordingDatabase(spark, uppercase_tables)
    )

    totals_df = reconcile_publications(spark, revised, "jdbc:example", str(tmp_path))
    assert set(values(totals_df.filter("difference != 0"))) == {
        (year, "fyaffte", 1, 3, -2) for year in (2017, 2018)
    }
    assert values(
        spark.read.parquet(f"{tmp_path}/academic_differences"), "pers_id", "missing"
    ) == {("c", True): 1}
    assert values(
        spark.read.parquet(f"{tmp_path}/staff_fte_differences"), "outcome"
    ) == {"equal": 2}
    del uppercase_tables["academic_detail"]
    with pytest.raises(LayoutError, match="Missing in the database: academic_detail"):
        reconcile_publications(spark, revised, "jdbc:example")
