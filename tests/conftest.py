import os
import tempfile

import duckdb
import pytest

from quarry.session import local_session

TABLES = [
    "order_topic", "line_topic", "offset_commits", "search_log", "order_headers", "order_lines",
    "calendar_days", "ip_rules", "blacklist", "staff_json", "votes", "keyed_writes",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = local_session("quarry-tests", cores="4", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        root = tempfile.mkdtemp(prefix="quarry-test-ckpt-")
        s.sparkContext.setCheckpointDir(root)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


def duck_over(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_over(sf_dir)


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck_over(odd_dir)
