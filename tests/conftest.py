import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from harvestlens.models.ensemble import Ensemble, load_models
from harvestlens.plans.feature_sets import History, build_history
from harvestlens.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS, build_session
from harvestlens.sources.tables import read_table
from tests.awkward_rows import write_with_edge_case_rows


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to the smallest dataset, with edge-case rows appended to its tables."""
    tables_dir = tmp_path_factory.mktemp("tables")
    write_with_edge_case_rows(data_root / "sf0.001", tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def medium_dir(data_root: Path) -> str:
    """Path to a dataset large enough for statistical checks."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def harvests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "harvests")


@pytest.fixture(scope="session")
def history(harvests: DataFrame) -> History:
    return build_history(harvests)


@pytest.fixture(scope="session")
def stored_models(spark: SparkSession, data_dir: str) -> list[Ensemble]:
    """The gradient-boosted and random forest models stored in `tree_nodes`."""
    return load_models(read_table(spark, data_dir, "tree_nodes"))


@pytest.fixture
def tight_limits(spark: SparkSession) -> Iterator[None]:
    """Force the large-table code paths on small inputs by splitting groups and disabling broadcasts."""
    spark.conf.set(MAX_GROUP_ROWS, "150")
    spark.conf.set(MAX_BROADCAST_BYTES, "0")
    yield
    spark.conf.unset(MAX_GROUP_ROWS)
    spark.conf.unset(MAX_BROADCAST_BYTES)
