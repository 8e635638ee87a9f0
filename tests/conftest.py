import os
import tempfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from txnflow import configure


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="txnflow-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("txnflow-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    configure(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


TOPIC_SCHEMA = pa.schema(
    [
        ("key", pa.string()),
        ("value", pa.string()),
        ("topic", pa.string()),
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("timestamp", pa.timestamp("us", tz="UTC")),
    ]
)


def write_table(folder, name, rows, schema):
    """Write rows (dicts) as one Parquet file ``<folder>/<name>.parquet``."""
    table = pa.Table.from_pylist(rows, schema=schema)
    pq.write_table(table, str(Path(folder) / f"{name}.parquet"))


def topic_rows(values, partition=0, start_offset=0, topic="txn-events", keys=None):
    """Topic records for the given values, at consecutive offsets."""
    import datetime as dt

    base = dt.datetime(2024, 6, 3, tzinfo=dt.timezone.utc)
    return [
        {
            "key": (keys[i] if keys else str(i + 1)),
            "value": v,
            "topic": topic,
            "partition": partition,
            "offset": start_offset + i,
            "timestamp": base + dt.timedelta(seconds=i),
        }
        for i, v in enumerate(values)
    ]
