import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from moderato.sources.tables import SCHEMAS


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="moderato-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("moderato-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(work, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_dir(), "odd")


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)


@pytest.fixture
def made(spark, scratch):
    """A data folder with the tables of another, some of them replaced."""

    def make(root, **tables):
        folder = os.path.join(scratch, f"made-{len(os.listdir(scratch))}")
        os.makedirs(folder)
        for name in SCHEMAS:
            target = f"{folder}/{name}.parquet"
            if name in tables:
                tables[name].coalesce(1).write.parquet(target)
            else:
                os.symlink(f"{root}/{name}.parquet", target)
        return folder

    return make
