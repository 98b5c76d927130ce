import os
import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import SparkSession

from busaudit.schemas import INPUT_SCHEMAS
from busaudit.sources.tables import Tables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("busaudit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="busaudit-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 samples."""
    return os.environ["TEST_DATA_DIR"]


def make_tables(spark, **rows) -> Tables:
    """Tables built from small in-memory rows; missing tables are empty."""
    frames = {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in INPUT_SCHEMAS.items()}
    return Tables(**frames)


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def d(text: str) -> date:
    return date.fromisoformat(text)
