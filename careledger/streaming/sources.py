"""Streaming readers of raw exports landing as Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careledger.schemas import RAW_COLUMNS, raw_schema


def read_raw_stream(spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A raw table as a stream of the Parquet files arriving in ``source_dir`` (a folder or a glob).

    The schema is the table's fixed all-text schema; ``files_per_batch`` caps
    how many new files one micro-batch takes.
    """
    reader = spark.readStream.schema(raw_schema(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir).select(*RAW_COLUMNS[table])
