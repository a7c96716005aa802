import os

import pytest
from pyspark.sql import DataFrameWriter

from matside.session import get_session, session_settings
from matside.sources import scratch
from tests import samples
from tests.compare import record_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        # Use a non-UTC zone, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    # Allow one retry per task to mimic a cluster.
    session = get_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables at three scale factors."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root, tmp_path_factory):
    """Return a directory of the smallest sample tables, with edge-case rows added to each."""
    return samples.write_with_edge_case_rows(
        f"{data_root}/sf0.001", tmp_path_factory.mktemp("tables")
    )


@pytest.fixture
def hot_keys(spark):
    with session_settings(spark, samples.LOW_HOT_KEY_THRESHOLD_SETTINGS):
        yield


@pytest.fixture
def many_files(spark):
    """Disable AQE partition coalescing so that small shuffles produce multiple partitions, as large ones do."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def stored_row_counts(monkeypatch):
    """Record the row count of every intermediate table that the test writes."""
    original_write = scratch.write_table
    row_counts = []

    def write_and_count(*args):
        stored_df = original_write(*args)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(scratch, "write_table", write_and_count)
    return row_counts


@pytest.fixture
def remote_folder(spark, tmp_path_factory):
    """Return a URI accessible only through the Hadoop FileSystem API, to simulate an object store."""
    temp_dir = tmp_path_factory.mktemp("store")
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{temp_dir.name}.link./data", temp_dir.as_uri()
    )
    return f"viewfs://{temp_dir.name}/data"


@pytest.fixture(scope="session", autouse=True)
def plans_of_written_tables():
    """Patch Parquet writes so that :func:`tests.compare.written_plans` can capture their plans."""
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        record_plan(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield
