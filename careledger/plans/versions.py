"""Refreshes kept as numbered versions, and what changed from one to the next.

A figure that shifts after a refresh can be traced to the rows behind it. Two
versions are compared by key and row hash, which reads and shuffles a few
numbers per row; only rows that differ are then looked up whole. A bit map sorts
out nearly all others before anything moves.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careledger.operators.materialize import materialize
from careledger.operators.relational import likely_members
from careledger.plans.audit import key_text
from careledger.plans.warehouse import ANALYTICS_ORDER, AnalyticsTables
from careledger.schemas import ANALYTICS_PRIMARY_KEYS
from careledger.sources.storage import create_layer, point_table, replace_table, write_version

KEYS = dict(ANALYTICS_PRIMARY_KEYS)


class RefreshVersions:
    """The analytics tables of several refreshes, as ``<table>_v<number>`` in one database."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark, self.database = spark, database
        self._written: dict[int, list[str]] = {}
        create_layer(spark, database)

    def write(self, number: int, tables: AnalyticsTables) -> AnalyticsTables:
        """Stores a refresh under ``number``; all its tables appear once they are written in full."""
        folders = {name: write_version(df, f"{self.database}.{name}_v{number}") for name, df in tables.items()}
        self._written.setdefault(number, []).extend(folders.values())
        for name, folder in folders.items():
            point_table(self.spark, f"{self.database}.{name}_v{number}", folder)
        return self.read(number)

    def read(self, number: int) -> AnalyticsTables:
        return AnalyticsTables(**{name: self.spark.table(f"{self.database}.{name}_v{number}") for name in ANALYTICS_ORDER})

    def numbers(self) -> list[int]:
        """The versions that can be read, oldest first."""
        names = [re.fullmatch(rf"{ANALYTICS_ORDER[0]}_v(\d+)", t.name) for t in self.spark.catalog.listTables(self.database)]
        return sorted(int(name[1]) for name in names if name)

    def drop_before(self, number: int) -> list[int]:
        """Drops all versions older than ``number`` and returns them.

        Files go with the versions that this object wrote; those of earlier runs
        leave the catalog, and their folders to whoever looks after the warehouse.
        """
        old = [n for n in self.numbers() if n < number]
        for n in old:
            for name in ANALYTICS_ORDER:
                self.spark.sql(f"DROP TABLE IF EXISTS {self.database}.{name}_v{n}")
            for folder in self._written.pop(n, []):
                path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        return old


def changed_rows(older: DataFrame, newer: DataFrame, key: list[str]) -> DataFrame:
    """``row_key, change, old_row, new_row`` for every row that two versions of a table don't share.

    Rows meet on ``key``, NULL equal to NULL. Equal rows pair off first and are
    left out; the others pair off as ``changed``, and what is left over is
    ``added`` (``old_row`` is NULL) or ``removed`` (``new_row`` is).
    """
    row = F.struct(*[F.col(c) for c in newer.columns])
    parts = [f"key_{place}" for place in range(len(key))]

    def hashed(df: DataFrame, sign: int) -> DataFrame:
        return df.select(*[F.col(c).alias(p) for c, p in zip(key, parts)], F.xxhash64(*newer.columns).alias("hash"), F.lit(sign).alias("sign"))

    sums = hashed(newer, 1).unionByName(hashed(older, -1)).groupBy(*parts, "hash").agg(F.sum("sign").alias("surplus"))
    surplus = materialize(sums.where("surplus <> 0"))

    def unpaired(df: DataFrame, sign: int, name: str) -> DataFrame:
        rows = df.select(key_text(key).alias("row_key"), row.alias(name), F.xxhash64(*newer.columns).alias("row_hash"), *[F.col(c).alias(f"own_{p}") for c, p in zip(key, parts)])
        own = surplus.where(F.col("surplus") * sign > 0)
        same = F.col("hash") == F.col("row_hash")
        for p in parts:
            same = same & F.col(p).eqNullSafe(F.col(f"own_{p}"))
        found = likely_members(rows, "row_hash", own.select("hash")).join(own, same).dropDuplicates([*parts, "hash"])
        copies = found.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.abs("surplus"))))
        place = F.row_number().over(Window.partitionBy(*parts).orderBy("hash", "copy"))
        return copies.select(*[F.col(p).alias(f"{name}_{p}") for p in parts], place.alias(f"{name}_place"), F.col("row_key").alias(f"{name}_key"), name)

    old, new = unpaired(older, -1, "old_row"), unpaired(newer, 1, "new_row")
    pair = F.col("old_row_place") == F.col("new_row_place")
    for p in parts:
        pair = pair & F.col(f"old_row_{p}").eqNullSafe(F.col(f"new_row_{p}"))
    change = F.when(F.col("old_row_place").isNull(), "added").when(F.col("new_row_place").isNull(), "removed").otherwise("changed")
    return old.join(new, pair, "full").select(F.coalesce("new_row_key", "old_row_key").alias("row_key"), change.alias("change"), "old_row", "new_row")


def refresh_change_report(older: AnalyticsTables, newer: AnalyticsTables, database: str) -> DataFrame:
    """``table_name, row_key, change, rows``: rows added, removed or changed from one refresh to the other.

    The rows themselves, with old and new values, go to ``<database>.changes_<table>``.
    """
    spark = newer.dim_patients.sparkSession
    create_layer(spark, database)
    out = None
    for name in ANALYTICS_ORDER:
        changes = f"{database}.changes_{name}"
        replace_table(changed_rows(older.table(name), newer.table(name), KEYS[name]), changes)
        counted = spark.table(changes).groupBy("row_key", "change").agg(F.count(F.lit(1)).alias("rows"))
        part = counted.select(F.lit(name).alias("table_name"), "row_key", "change", "rows")
        out = part if out is None else out.unionByName(part)
    return out
