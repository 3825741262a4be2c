import pytest

from rentlens import build_session
from tests.awkward import generate_edge_case_tables, write_input_tables

# The tests run thousands of tiny jobs, so low per-job overhead matters more than throughput.
LOW_OVERHEAD_SETTINGS = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC"
    ),
    "spark.buffer.pageSize": "1m",
    "spark.shuffle.sort.bypassMergeThreshold": "0",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        **LOW_OVERHEAD_SETTINGS,
        "spark.sql.shuffle.partitions": "8",
        # Keep small tables spread over several partitions, as large ones would be.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("empty"), {})
