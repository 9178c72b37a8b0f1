import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelftrail.operators.skew import SMALL_TABLE_SETTING
from shelftrail.sources.database import Database
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(temp_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        # Use a time zone with DST to verify that results do not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def database(spark, tmp_path):
    return Database(spark, str(tmp_path / "database"))


@pytest.fixture
def split_hot_keys(spark):
    """Force the hot-key code paths on small tables and disable automatic broadcast joins."""
    with settings(
        spark,
        {
            SMALL_TABLE_SETTING: "1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


@pytest.fixture(params=["whole keys", "split keys"])
def either_way(request):
    """Run a test both with and without hot-key splitting."""
    if request.param == "split keys":
        request.getfixturevalue("split_hot_keys")
