"""Typed tables that are declared first and then filled from the cleaned rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.plans.warehouse import AnalyticsTables
from careledger.schemas import ANALYTICS_COLUMNS
from careledger.sources.storage import create_layer, declare_table, insert_select

DECLARED = ["dim_patients", "dim_providers", "fact_encounters"]


def insert_declared_tables(spark: SparkSession, cleaned: AnalyticsTables, database: str) -> DataFrame:
    """Declares the patient, provider and encounter tables afresh and inserts the cleaned rows by position.

    Returns what the filled tables hold: ``table_name, position, column_name,
    column_type, non_null, distinct_values`` for each of their columns.
    """
    create_layer(spark, database)
    for name in DECLARED:
        declare_table(spark, f"{database}.{name}", ANALYTICS_COLUMNS[name])
    for name in DECLARED:
        insert_select(cleaned.table(name), f"{database}.{name}")
    profiles = [column_profile(spark.table(f"{database}.{name}"), name) for name in DECLARED]
    return profiles[0].unionByName(profiles[1]).unionByName(profiles[2])


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """Filled and distinct values of every column, from one pass; text is compared exactly."""
    values = F.posexplode(F.array(*[F.col(c).cast("string") for c in table.columns])).alias("place", "value")
    counted = table.select(values).groupBy("place", "value").agg(F.count(F.lit(1)).alias("rows"))
    held = counted.groupBy("place").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("rows"))), F.lit(0)).alias("non_null"), F.count("value").alias("distinct_values")
    )
    declared = [(name, place, f.name, f.dataType.simpleString()) for place, f in enumerate(table.schema, 1)]
    columns = table.sparkSession.createDataFrame(declared, "table_name string, position int, column_name string, column_type string")
    joined = columns.join(held, F.col("place") + 1 == F.col("position"), "left")
    return joined.select(*columns.columns, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("non_null", "distinct_values")])
