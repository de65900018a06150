from __future__ import annotations

import os
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.compare import get_physical_plan
from tests.odd_tables import EdgeCaseTableGenerator, write_data_dir
from wordprior.runtime import SESSION_SETTINGS


@pytest.fixture(scope="session")
def spark():
    """Create a local SparkSession in a time zone far from UTC to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the smallest sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample sf0.001")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list[tuple]]:
    return EdgeCaseTableGenerator(seed=0).all()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd_rows) -> str:
    return write_data_dir(tmp_path_factory.mktemp("odd"), odd_rows)


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def stored_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan at each checkpoint or write, since downstream plans omit it."""
    plans = []

    def patch_method(cls: type, name: str, get_df) -> None:
        original_method = getattr(cls, name)

        def capture_plan(self, *args, **kwargs):
            plans.append(get_physical_plan(get_df(self)))
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, name, capture_plan)

    patch_method(type(spark.range(0)), "checkpoint", lambda df: df)
    for name in ("parquet", "text"):
        patch_method(DataFrameWriter, name, lambda writer: writer._df)
    return plans


@pytest.fixture
def setting(spark):
    """Return a context manager that temporarily overrides a Spark config value."""

    @contextmanager
    def override_conf(name: str, value):
        original_value = spark.conf.get(name, None)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            if original_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_value)

    return override_conf
