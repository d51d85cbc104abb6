"""A SparkSession with the settings these jobs are designed around.

Settings already present (from ``spark-submit``, ``spark-defaults.conf`` or
``extra``) win; the defaults below only fill what is unset.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    # re-plan joins and partition counts from measured shuffle sizes
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # split oversized join partitions (a busy provider, a large claim batch)
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # broadcast a join side only when its measured size is under 64 MB
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    # scan splits of about 256 MB of Parquet per task
    "spark.sql.files.maxPartitionBytes": "256MB",
    # instants are written and compared in UTC
    "spark.sql.session.timeZone": "UTC",
    # streaming deduplication keeps every line id: keep that state off the heap
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "careledger", master: str | None = None, extra: dict | None = None) -> SparkSession:
    """Creates or reuses a session, filling unset settings from ``RECOMMENDED``.

    ``spark.checkpoint.dir`` is not set here: on a cluster it must name a
    shared folder, which only the deployment knows.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in RECOMMENDED.items():
        if spark.conf.get(key, None) in (None, "") and key not in (extra or {}):
            spark.conf.set(key, value)
    return spark
