"""Catalog layers and table sinks.

A layer is a catalog database of Parquet tables. A table is replaced whole, so
a rerun gives the same tables, or declared empty with fixed columns and then
filled. Views published for other sessions are catalog views over catalog tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def create_layer(spark: SparkSession, name: str) -> None:
    """Creates a layer (a catalog database) if it does not exist yet."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")


def fresh_folder(spark: SparkSession, table: str) -> str:
    """A folder that no one has used, in the database of ``table`` (``database.name``)."""
    database, name = table.split(".")
    return f"{spark.catalog.getDatabase(database).locationUri}/{name}-{uuid.uuid4().hex}"


def write_version(df: DataFrame, table: str) -> str:
    """Writes ``df`` to a fresh folder in the database of ``table``; returns the folder.

    No table sees the rows until ``point_table`` names the folder.
    """
    folder = fresh_folder(df.sparkSession, table)
    df.write.parquet(folder)
    return folder


def point_table(spark: SparkSession, table: str, folder: str) -> None:
    """Makes the fully written ``folder`` the content of ``table``.

    A table of the same columns changes over in one catalog operation. Folders
    of earlier versions stay, so queries that still read them end well; whoever
    looks after the warehouse removes them.
    """
    schema = spark.read.parquet(folder).schema
    shape = [(f.name, f.dataType) for f in schema]
    if spark.catalog.tableExists(table) and [(f.name, f.dataType) for f in spark.table(table).schema] == shape:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(table, path=folder, source="parquet", schema=schema)
    spark.catalog.refreshTable(table)


def replace_table(df: DataFrame, table: str) -> None:
    """Replaces a table with the rows of ``df`` (columns as in ``df``), which may read that table."""
    point_table(df.sparkSession, table, write_version(df, table))


def declare_table(spark: SparkSession, table: str, columns: Sequence[tuple[str, str]]) -> None:
    """Declares ``table`` anew, empty, with ``(name, type)`` columns in the given order."""
    schema = T.StructType([T.StructField(name, T.DataType.fromDDL(kind)) for name, kind in columns])
    replace_table(spark.createDataFrame([], schema), table)


def _fitting(value: Column, field: T.StructField, place: int) -> Column:
    """The value in the column's type; one that the type can't hold stops the job."""
    kind = field.dataType.simpleString()
    cast = value.try_cast(kind)
    message = F.format_string(f"column {place} ({field.name} {kind}) can't hold '%s'", value.cast("string"))
    return F.when(value.isNotNull() & cast.isNull(), F.raise_error(message).cast(kind)).otherwise(cast).alias(field.name)


def insert_select(df: DataFrame, table: str) -> None:
    """Adds the rows of ``df`` to a declared table, binding columns by position whatever they are called.

    Too few or too many columns, or a value that its column can't hold, fail
    the insert and leave the table as it was.
    """
    fields = df.sparkSession.table(table).schema.fields
    if len(fields) != len(df.columns):
        raise ValueError(f"{table} has {len(fields)} columns, the rows to insert have {len(df.columns)}")
    numbered = df.toDF(*[f"c{place}" for place in range(len(fields))])
    numbered.select(*[_fitting(F.col(f"c{place}"), field, place + 1) for place, field in enumerate(fields)]).write.insertInto(table)


def bucketed_layout(df: DataFrame, table: str, key: str, buckets: int) -> None:
    """Writes ``df`` as a table hash-bucketed and sorted by ``key``.

    Joins and aggregations on ``key`` between tables bucketed the same way read
    matching buckets directly instead of shuffling either side. The rows go to a
    fresh folder under a passing name, and the table changes over when they are
    complete.
    """
    spark, folder = df.sparkSession, fresh_folder(df.sparkSession, table)
    written = f"{table.split('.')[0]}.{folder.rsplit('/', 1)[1].replace('-', '_')}"
    df.write.format("parquet").option("path", folder).bucketBy(buckets, key).sortBy(key).saveAsTable(written)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"ALTER TABLE {written} RENAME TO {table}")


def publish_view(spark: SparkSession, name: str, select_sql: str) -> None:
    """Creates or replaces a catalog view, readable from every session of the application."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {select_sql}")
