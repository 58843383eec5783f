from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])  # for the tasks

# Raw rows shaped like an export of the source warehouse; made up for the tests.
USERS = [
    ("alice", "android", "phone", "2015-01-02 03:04:05", 5, 2),
    ("bob", None, None, None, None, None),
    ("bob", "ios", "tablet", "2015-06-01 00:00:00", 7, 1),
    (None, "ios", "phone", "2015-01-02 03:04:05", 1, 1),
    ("", "ios", "phone", "junk", -1, 0),
    ("Aa", "android", "phone", "2015-01-02 03:04:05.678", 1, 1),
    ("dummy", "ios", "phone", None, 9, 9),
]
EDGES = [
    ("alice", "bob", 3, 1, 0),
    ("alice", "bob", 3, 1, 0),
    ("bob", "alice", None, None, None),
    ("alice", "alice", 1, 0, 0),
    ("", "alice", 1, 1, 1),
    ("alice", "BB", 2, 2, 2),
    ("alice", "ghost", 1, 1, 1),
    ("ghost", "bob", 1, 1, 1),
    ("ghost", "nobody", 1, 1, 1),
    ("dummy", "alice", 1, 1, 1),
    (None, "bob", 1, 1, 1),
    ("alice", None, 1, 1, 1),
]
USER_DDL = "from_user string, os string, dev_type string, reg_time string, no_h2h bigint, no_tl bigint"
EDGE_DDL = "from_user string, to_user string, no_h2h bigint, no_likes bigint, no_cbg bigint"


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="graphload-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("graphload-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="graphload-test-run-")


@pytest.fixture()
def raw_users(spark):
    return spark.createDataFrame(USERS, USER_DDL)


@pytest.fixture()
def raw_edges(spark):
    return spark.createDataFrame(EDGES, EDGE_DDL)


def rows(df, *cols):
    """Sorted list of tuples of a DataFrame, for order-insensitive comparison."""
    selected = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in selected.collect()), key=repr)
