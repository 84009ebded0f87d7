"""Shared fixtures: a session-scoped SparkSession, sample data, and an empty warehouse."""

import os
import sys
from pathlib import Path

import pytest

from milepost.session import get_spark_session
from milepost.storage.warehouse import Warehouse
from tests.support.plans import LARGE_DATA_CONF, configured

# Without its native library, Hadoop spawns a process per file written, so use a cheap launcher.
_LAUNCH_MECHANISM = "vfork" if sys.platform == "linux" else "posix_spawn"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = get_spark_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            # Tests are short, so startup time matters more than peak throughput.
            "spark.buffer.pageSize": "1m",
            "spark.sql.ui.explainMode": "simple",
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
                f"-Djdk.lang.Process.launchMechanism={_LAUNCH_MECHANISM}"
            ),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    """Return the directory of sample exports, with one subdirectory per dataset size."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def large_data_plans(spark):
    """Force large-data query plans on small test datasets."""
    with configured(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(
    params=[{}, LARGE_DATA_CONF], ids=["small-data plans", "large-data plans"]
)
def either_plans(spark, request):
    with configured(spark, request.param):
        yield
