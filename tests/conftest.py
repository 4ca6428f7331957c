import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from nightshelf.session import build_session
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.support import physical_plan

# Small test jobs finish too quickly to benefit from the JVM's optimizing JIT compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession that retries failed tasks once and uses a time zone with DST."""
    options = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.buffer.pageSize": "2m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*,2]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_rows():
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_rows):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_rows)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark SQL configs for the duration of one test."""
    original_conf = {}

    def set_conf(options):
        for name, value in options.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def only_shuffles(settings):
    """Disable auto-broadcast and partition coalescing so small tables get large-table plans."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame a test writes, in write order."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans
