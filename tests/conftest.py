import pytest

from musterbook.publishing.runs import publish_all_years
from musterbook.publishing.tables import all_employee_positions
from musterbook.session import build_session
from tests.scrambled import make_random_warehouse
from tests.support import require_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the folder containing the smallest set of realistic extracts."""
    return require_data_folder("sf0.001")


@pytest.fixture(scope="session")
def scrambled(tmp_path_factory) -> str:
    """Generate randomized extracts with many edge cases and return their folder."""
    return make_random_warehouse(seed=1).write(tmp_path_factory.mktemp("scrambled"))


@pytest.fixture(scope="session")
def published(spark, scrambled, tmp_path_factory) -> str:
    """Publish the ``scrambled`` extracts and return the output folder. Tests must not write to it."""
    folder = str(tmp_path_factory.mktemp("published"))
    publish_all_years(spark, scrambled, folder)
    all_employee_positions(spark, scrambled, folder)
    return folder


@pytest.fixture
def large_data(spark):
    """Simulate large data by disabling automatic broadcast joins and lowering AQE size thresholds to a few kilobytes."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def plan_of(capsys, large_data):
    def explain(df):
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain
