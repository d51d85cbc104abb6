"""Writing small hand-built raw tables for tests: every column text, unlisted columns NULL."""

from __future__ import annotations

import os

from careledger.schemas import RAW_COLUMNS, raw_schema


def write_raw(spark, folder: str, tables: dict[str, list[dict]]) -> str:
    """Writes each table's rows as ``<folder>/<table>.parquet``; tables not given are empty."""
    for table, cols in RAW_COLUMNS.items():
        rows = [tuple(r.get(c) for c in cols) for r in tables.get(table, [])]
        spark.createDataFrame(rows, raw_schema(table)).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{table}.parquet")
        )
    return folder
