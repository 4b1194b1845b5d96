import os
import tempfile

import pytest

from ludex.schema import CATALOG_TABLES
from ludex.session import local_session
from tests.feed_rows import add_feed_records


@pytest.fixture(scope="session")
def spark():
    # Tests create their own checkpoint folder only when the session names none.
    return local_session(cores=8, shuffle_partitions=8, checkpoint_dir=tempfile.mkdtemp(prefix="ludex-ckpt-"))


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="session")
def medium(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def db_small(spark, small):
    from ludex.sources.catalog import read_catalog

    return read_catalog(spark, small)


@pytest.fixture(scope="session")
def db_odd(spark, odd):
    from ludex.sources.catalog import read_catalog

    return read_catalog(spark, odd)


@pytest.fixture
def folder(spark, small, tmp_path):
    """A copy of the catalogue with the first half of every feed."""
    for table in CATALOG_TABLES:
        spark.read.parquet(f"{small}/{table}.parquet").write.parquet(str(tmp_path / f"{table}.parquet"))
    add_feed_records(spark, small, tmp_path, 0)
    return tmp_path
