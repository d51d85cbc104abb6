"""Publishing the good rows and setting the bad ones aside, instead of blocking on a single bad row.

Tables are judged parents first. A row that references no published row is set
aside too, so quarantine follows a patient, provider or visit down to every
row that depends on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.operators.quality import any_null
from careledger.plans import audit
from careledger.plans.layers import publish_written
from careledger.plans.warehouse import ANALYTICS_ORDER, AnalyticsTables
from careledger.schemas import ANALYTICS_PRIMARY_KEYS, ANALYTICS_REFERENCES, ANALYTICS_REQUIRED
from careledger.sources.storage import create_layer, fresh_folder, point_table, write_version

KEYS = dict(ANALYTICS_PRIMARY_KEYS)
#: Value of ``reason`` that marks a row as fit to be published.
GOOD = "none"


def judge_rows(table: str, rows: DataFrame, published: dict[str, DataFrame]) -> DataFrame:
    """Adds ``reason``, the first that applies, to every row of an analytics table.

    ``null``: a required column or a part of the key is NULL. ``duplicate_key``:
    another row has the same key. ``missing_parent``: a reference names no row of
    ``published``, which holds the parents judged before. ``none``: the row is good.

    Repeated keys and missing references are found on distinct values, so what a
    busy patient adds to the joins is one flag.
    """
    key = KEYS[table]
    required = [column for of, column in ANALYTICS_REQUIRED if of == table]
    repeated = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    flagged = rows.join(repeated.withColumn("repeated", F.lit(True)).drop("copies"), key, "left")
    missing = F.lit(False)
    for number, (of, column, parent) in enumerate(ANALYTICS_REFERENCES):
        if of != table:
            continue
        flag, value = f"missing_{number}", f"value_{number}"
        named = rows.select(F.col(column).alias(value)).where(F.col(value).isNotNull()).distinct()
        absent = named.join(published[parent], named[value] == published[parent]["id"], "left_anti")
        flagged = flagged.join(absent.withColumn(flag, F.lit(True)), F.col(column) == F.col(value), "left")
        missing = missing | F.col(flag).isNotNull()
    reason = (
        F.when(any_null([*key, *required]), "null")
        .when(F.col("repeated").isNotNull(), "duplicate_key")
        .when(missing, "missing_parent")
        .otherwise(GOOD)
    )
    return flagged.select(*[F.col(c) for c in rows.columns], reason.alias("reason"))


def quarantine_and_publish(spark: SparkSession, built: AnalyticsTables, database: str, quarantine: str) -> DataFrame:
    """Publishes the rows of ``built`` that break no rule, and keeps all others with their reason.

    Good rows become the tables of ``database``, with the four report views over
    them; bad ones go whole to the tables of the same names in ``quarantine``.
    Everything is written and checked before any table is pointed at it, so a
    run that fails leaves the published state as it was. Returns ``table_name,
    row_key, reason, rows``.
    """
    create_layer(spark, database)
    create_layer(spark, quarantine)
    good: dict[str, str] = {}
    bad: dict[str, str] = {}
    published: dict[str, DataFrame] = {}
    for name in ANALYTICS_ORDER:
        # Judging reads a table's keys and references several times, so it is built only once.
        rows = spark.read.parquet(write_version(built.table(name), f"{quarantine}.{name}"))
        folder = fresh_folder(spark, f"{database}.{name}")
        judge_rows(name, rows, published).write.partitionBy("reason").parquet(folder)
        judged = spark.read.schema(_with_reason(rows)).parquet(folder)
        bad[name] = write_version(judged.where(F.col("reason") != GOOD), f"{quarantine}.{name}")
        good[name] = f"{folder}/reason={GOOD}"
        if judged.where(F.col("reason") == GOOD).isEmpty():
            good[name] = write_version(judged.where(F.col("reason") == GOOD).drop("reason"), f"{database}.{name}")
        published[name] = spark.read.parquet(good[name])
    report = audit.analytics_integrity_report(AnalyticsTables(**published))
    good["integrity_report"] = write_version(report, f"{database}.integrity_report")
    broken = spark.read.parquet(good["integrity_report"]).where("rule <> 'total' and violations > 0")
    if not broken.isEmpty():
        raise RuntimeError(f"rows fit to be published still break a rule: {broken.first()}")
    publish_written(spark, database, AnalyticsTables(**published), good)
    for name, folder in bad.items():
        point_table(spark, f"{quarantine}.{name}", folder)
    listed = [_quarantined(spark.table(f"{quarantine}.{name}"), name) for name in ANALYTICS_ORDER]
    out = listed[0]
    for part in listed[1:]:
        out = out.unionByName(part)
    return out


def _with_reason(rows: DataFrame):
    return rows.withColumn("reason", F.lit("")).schema


def _quarantined(rows: DataFrame, name: str) -> DataFrame:
    counted = rows.groupBy(audit.key_text(KEYS[name]).alias("row_key"), "reason").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(F.lit(name).alias("table_name"), "row_key", "reason", "rows")


# DuckDB statement over the built tables: reasons cascade from parents to children.
def _quarantine_sql() -> str:
    parts, listed = [], []
    for name in ANALYTICS_ORDER:
        key = KEYS[name]
        nulls = " OR ".join(f"{c} IS NULL" for c in dict.fromkeys([*key, *[c for t, c in ANALYTICS_REQUIRED if t == name]]))
        orphan = " OR ".join(
            f"({c} IS NOT NULL AND {c} NOT IN (SELECT id FROM q_{parent} WHERE reason IS NULL))" for t, c, parent in ANALYTICS_REFERENCES if t == name
        )
        parts.append(
            f"q_{name} AS (SELECT *, CASE WHEN {nulls} THEN 'null' WHEN count(*) OVER (PARTITION BY {', '.join(key)}) > 1 THEN 'duplicate_key' "
            f"WHEN {orphan or 'false'} THEN 'missing_parent' END AS reason FROM {name})"
        )
        text = ", ".join(f"coalesce({c}, '')" for c in key)
        listed.append(f"SELECT '{name}' AS table_name, concat_ws('|', {text}) AS row_key, reason, count(*) AS rows FROM q_{name} WHERE reason IS NOT NULL GROUP BY ALL")
    return "WITH " + ",\n".join(parts) + "\n" + "\nUNION ALL\n".join(listed)


QUARANTINE_SQL = _quarantine_sql()
