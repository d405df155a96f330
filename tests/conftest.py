import glob
import os

import duckdb
import pytest

from lakeshift.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(app="lakeshift-tests", cores=4, shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def duck_for():
    """A DuckDB connection with every table of a folder registered as a view."""
    cache = {}

    def make(folder):
        if folder not in cache:
            con = duckdb.connect()
            con.sql("SET TimeZone='UTC'")
            for path in glob.glob(os.path.join(folder, "*.parquet")):
                name = os.path.basename(path)[: -len(".parquet")]
                con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
            cache[folder] = con
        return cache[folder]

    return make
