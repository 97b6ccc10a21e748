import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from orderloom.session import SESSION_SETTINGS, configured
from orderloom.sources.table import Table
from tests.odd_rows import write_edge_case_datasets


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config(map=SESSION_SETTINGS)
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(small_data, tmp_path_factory) -> str:
    """Return the path to a copy of the small datasets with synthetic edge-case rows mixed in."""
    output_dir = tmp_path_factory.mktemp("odd-data")
    write_edge_case_datasets(Path(small_data), output_dir)
    return str(output_dir)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so small inputs span all shuffle partitions, as large ones would."""
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Record the physical plan of every DataFrame subsequently written to a ``Table``."""
    plans, original_writer = [], Table._writer

    def recording_writer(table, df, *layout_args):
        plans.append(
            df.select(*table.columns)._jdf.queryExecution().sparkPlan().toString()
        )
        return original_writer(table, df, *layout_args)

    monkeypatch.setattr(Table, "_writer", recording_writer)
    return plans
