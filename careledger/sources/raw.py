"""Reading the raw layer.

The raw layer holds six all-text tables. They are read with their fixed
schemas, so column pruning and filter push-down reach the Parquet scan and no
type is ever inferred from data.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from careledger.schemas import RAW_COLUMNS, raw_schema


@dataclass(frozen=True)
class RawTables:
    """The six raw tables as lazy DataFrames."""

    patients: DataFrame
    providers: DataFrame
    encounters: DataFrame
    conditions: DataFrame
    claims: DataFrame
    claim_transactions: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self):
        for name in RAW_COLUMNS:
            yield name, self.table(name)


def read_raw_table(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    """One raw table stored as ``<raw_dir>/<table>.parquet``, columns in raw order."""
    path = os.path.join(raw_dir, f"{table}.parquet")
    return spark.read.schema(raw_schema(table)).parquet(path).select(*RAW_COLUMNS[table])


def read_raw(spark: SparkSession, raw_dir: str) -> RawTables:
    """All six raw tables of a folder of Parquet files."""
    return RawTables(**{t: read_raw_table(spark, raw_dir, t) for t in RAW_COLUMNS})


def read_raw_catalog(spark: SparkSession, database: str) -> RawTables:
    """All six raw tables from a catalog database written by ``load_raw_layer``."""
    return RawTables(
        **{t: spark.table(f"{database}.{t}").select(*RAW_COLUMNS[t]) for t in RAW_COLUMNS}
    )
