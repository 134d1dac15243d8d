"""Tests for detecting and repairing corrupted editions. Each test modifies its own copy of the publication."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from musterbook.publishing.editions import (
    repair_publication,
    republish_as_one_unit,
    roll_back_publication,
)
from musterbook.publishing.manifests import EditionError, ManifestStore
from musterbook.publishing.publication import CENSUS_TABLES, open_publication
from musterbook.publishing.runs import append_census_year
from musterbook.publishing.seals import verify_publication
from tests.support import make_funded_warehouse, values


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory) -> Path:
    """Write two years of extracts and publish two editions. The second edition corrects 2018."""
    base_dir = tmp_path_factory.mktemp("sealed")
    republish_as_one_unit(
        spark,
        make_funded_warehouse(2017, 2018).write(base_dir / "extracts"),
        str(base_dir / "census"),
    )
    append_census_year(
        spark,
        make_funded_warehouse(2018).appoint(3, "c").write(base_dir / "later"),
        str(base_dir / "census"),
    )
    return base_dir


@pytest.fixture
def census(original, tmp_path) -> str:
    return str(
        shutil.copytree(
            original / "census",
            tmp_path / "census",
            ignore=shutil.ignore_patterns("*.crc"),
        )
    )


def get_partition_file(
    spark, census_dir: str, table_name: str, year: int, edition: int = 2
) -> Path:
    generations = ManifestStore(spark, census_dir).read(edition).generations
    (generation,) = (name for name, years in generations.items() if year in years)
    (file,) = Path(census_dir, generation, table_name, f"cyear={year}").glob(
        "*.parquet"
    )
    return file


def test_verify_classifies_corruption_and_ignores_row_order_and_file_layout(
    spark, census
):
    shutil.rmtree(get_partition_file(spark, census, "academic_detail", 2018).parents[1])
    get_partition_file(spark, census, "nonacademic_fte_detail", 2018).write_bytes(
        b"garbled"
    )
    duplicated_file = get_partition_file(spark, census, "cost_fund_distribution", 2017)
    shutil.copy(duplicated_file, duplicated_file.with_name("copy.parquet"))
    altered_file = get_partition_file(spark, census, "person_position_job", 2017)
    table = pq.ParquetFile(altered_file).read()
    assert table["pos_ttl"].null_count == len(table)
    pq.write_table(
        table.rename_columns({"pers_id": "pos_ttl", "pos_ttl": "pers_id"}), altered_file
    )
    reordered_file = get_partition_file(spark, census, "person_position_job", 2018)
    table = pq.ParquetFile(reordered_file).read()
    pq.write_table(table.take([2, 0]), reordered_file)
    pq.write_table(table.take([1]), reordered_file.with_name("rest.parquet"))

    partition_states = values(verify_publication(spark, census))
    assert len(partition_states) == 2 * len(CENSUS_TABLES)
    assert {row for row in partition_states if row[-1] != "intact"} == {
        ("academic_detail", 2018, 2, 0, "rows_lost"),
        ("nonacademic_fte_detail", 2018, 1, 0, "rows_lost"),
        ("cost_fund_distribution", 2017, 2, 4, "rows_added"),
        ("person_position_job", 2017, 2, 2, "altered"),
    }


def test_repair_rebuilds_only_corrupted_year_and_supersedes_edition(
    spark, original, census
):
    published_rows = values(open_publication(spark, census).read("academic_detail"))
    get_partition_file(spark, census, "academic_detail", 2017).write_bytes(b"garbled")
    files_before = set(Path(census).rglob("*.parquet"))

    repair_report_df = repair_publication(spark, str(original / "extracts"), census)
    assert values(repair_report_df, "cyear", "found", "rebuilt") == {
        (2017, "rows_lost", True): 1,
        (2017, "intact", True): 6,
        (2018, "intact", False): 7,
    }
    assert (
        values(open_publication(spark, census).read("academic_detail"))
        == published_rows
    )
    assert not any(
        "cyear=2018" in file.parts
        for file in set(Path(census).rglob("*.parquet")) - files_before
    )
    assert values(repair_publication(spark, "no extracts needed", census), "found") == {
        "intact": 14
    }
    manifest = ManifestStore(spark, census).current()
    assert (manifest.edition, manifest.action, manifest.earlier) == (3, "repair", 1)


def test_repair_from_mismatched_extracts_fails_without_publishing(
    spark, original, census
):
    get_partition_file(spark, census, "cost_fund_distribution", 2018).unlink()
    with pytest.raises(
        EditionError,
        match="does not give what was published of academic_detail in 2018",
    ):
        repair_publication(spark, str(original / "extracts"), census)
    assert ManifestStore(spark, census).editions() == [1, 2]


def test_rollback_rejects_corrupted_edition(spark, census):
    get_partition_file(spark, census, "employee_org_relation", 2018, edition=1).unlink()
    with pytest.raises(EditionError, match="Edition 1 of .* is damaged in 2018"):
        roll_back_publication(spark, census)
    assert ManifestStore(spark, census).editions() == [1, 2]


def test_rollback_to_specific_edition_restores_checksums(spark, census):
    manifests = ManifestStore(spark, census)
    roll_back_publication(spark, census)
    roll_back_publication(spark, census, edition=2)
    assert (
        manifests.read(3).seals
        == manifests.read(1).seals
        != manifests.read(2).seals
        == manifests.read(4).seals
    )
    assert values(open_publication(spark, census).read("academic_detail"), "cyear") == {
        2017: 1,
        2018: 2,
    }


def test_verify_reports_years_without_checksums_as_unsealed(spark, census, tmp_path):
    manifests = ManifestStore(spark, census)
    manifests.commit(manifests.current(), "adopt", manifests.read(1).generations, None)
    assert values(verify_publication(spark, census), "sealed_rows", "state") == {
        (None, "unsealed"): 14
    }
    with pytest.raises(EditionError, match="has no editions"):
        verify_publication(spark, str(tmp_path))
