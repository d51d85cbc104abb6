"""Shared fixtures: one local Spark session and DuckDB access to the raw tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

RAW_TABLES = ["patients", "providers", "encounters", "conditions", "claims", "claim_transactions"]


def data_dir(name: str) -> str:
    """A folder of raw test tables under ``$TEST_DATA_DIR`` (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="careledger-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("careledger-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="careledger-run-")


@pytest.fixture(scope="session")
def built(spark):
    """Folders of the built tables and views of a raw folder, written once for the statements that read them."""
    from careledger import jobs
    from careledger.plans.layers import report_frames

    folders: dict[str, str] = {}

    def build(raw_dir: str) -> str:
        if raw_dir not in folders:
            out = folders[raw_dir] = tempfile.mkdtemp(prefix="careledger-built-")
            analytics = jobs.analytics(spark, raw_dir)
            for name, df in [*analytics.items(), *report_frames(analytics).items()]:
                df.write.parquet(os.path.join(out, name))
        return folders[raw_dir]

    return build


def duck(raw_dir: str, built_dir: str | None = None):
    """A DuckDB connection with the raw tables, and those of ``built_dir``, as views."""
    import duckdb

    con = duckdb.connect()
    for t in RAW_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(raw_dir, t + '.parquet')}')")
    for t in os.listdir(built_dir) if built_dir else []:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(built_dir, t, '*.parquet')}')")
    return con
