"""A keyed table updated by upserts, stored as versioned Parquet changes.

Without a transactional table format, an upsert that rewrites the whole
target for every batch costs the target's size per batch. Here each batch of
new or replaced rows is written once, in a folder named for its number, and
readers take every key's row from the last batch that has it. A batch counts
once its number is noted as committed, so a half-written one is never read.

Writing a batch is idempotent: a replayed batch overwrites its own folder
with the same rows, so restarts never duplicate a key.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.operators.materialize import lookup

VERSION = "version"


class ChangelogTable:
    """Upserts keyed rows into versioned Parquet folders under ``path``."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.commits = os.path.join(path, "_commits")

    def _version_path(self, version: int) -> str:
        return os.path.join(self.path, f"{VERSION}={version}")

    def _read(self, path: str, schema: str | None) -> DataFrame | None:
        """The rows under ``path``, or None where nothing has been written yet; other errors are raised."""
        try:
            reader = self.spark.read
            return (reader.schema(schema) if schema else reader).parquet(path)
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    def committed(self) -> DataFrame:
        """Committed version numbers (one row each, possibly repeated)."""
        found = self._read(self.commits, f"{VERSION} long")
        return self.spark.createDataFrame([], f"{VERSION} long") if found is None else found

    def committed_versions(self) -> set[int]:
        """The committed version numbers; one small row per merged batch."""
        return {r[0] for r in self.committed().distinct().collect()}

    def is_committed(self, version: int) -> bool:
        return version in self.committed_versions()

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Writes ``rows`` (at most one per key) as ``version`` and commits it."""
        rows.write.mode("overwrite").parquet(self._version_path(version))
        self.spark.createDataFrame([(version,)], f"{VERSION} long").write.mode("append").parquet(self.commits)

    def current(self, schema: str | None = None) -> DataFrame:
        """The table now: each key's row from its greatest committed version.

        Only keys that several versions hold are resolved. They are found by key
        and version alone, so rows of all other keys are read where they lie.
        """
        columns = None if schema is None else f"{schema}, {VERSION} long"
        changes = self._read(self.path, columns)
        if changes is None:
            if schema is None:
                raise ValueError(f"{self.path} is empty: its columns must be given")
            return self.spark.createDataFrame([], schema)
        live = changes.join(F.broadcast(self.committed().distinct()), VERSION, "left_semi")
        names = {c: f"__key_{place}" for place, c in enumerate(self.key)}
        versions = live.groupBy(*self.key).agg(F.max(VERSION).alias("__latest"), F.count(F.lit(1)).alias("__versions"))
        again = lookup(versions.where("__versions > 1").select(*[F.col(c).alias(n) for c, n in names.items()], "__latest"))
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(n)) for c, n in names.items()])
        latest = live.join(again, same, "left").where(F.col("__latest").isNull() | (F.col(VERSION) == F.col("__latest")))
        return latest.select(*self.key, *[c for c in live.columns if c not in self.key and c != VERSION])
