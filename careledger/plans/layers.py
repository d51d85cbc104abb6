"""The raw and analytics layers as catalog databases, and the jobs that fill them.

* ``load_raw_layer``: comma-separated exports -> six all-text raw tables.
* ``refresh_warehouse``: load, check, clean into staging, check again and
  publish the analytics tables and report views only if every rule passes.
* ``publish_report_views``: materialise the four report views and expose them
  as catalog views.
* ``bucketed_fact_layout``: rewrite the cleaned tables bucketed on their join keys.

Writes always go to a fresh folder, to which the table is pointed once it is
complete, so a failed or stopped write leaves the published tables as they were,
and a load works from any session, whatever an earlier one left behind.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.plans import audit, reports
from careledger.plans.warehouse import ANALYTICS_ORDER, REPORTING_DATE, AnalyticsTables, build_analytics
from careledger.schemas import RAW_LOAD_ORDER
from careledger.sources.csv import export_paths, read_export
from careledger.sources.raw import RawTables, read_raw_catalog
from careledger.sources.storage import bucketed_layout, create_layer, point_table, publish_view, replace_table, write_version


@dataclass(frozen=True)
class Layers:
    """Catalog database names of the layers."""

    raw: str = "careledger_raw"
    analytics: str = "careledger_analytics"


def load_raw_layer(spark: SparkSession, csv_dir: str, layers: Layers = Layers()) -> DataFrame:
    """Loads the six exports of ``csv_dir`` into the raw layer, parents first.

    Each export is parsed whole before the raw table is pointed at it, so a
    malformed file fails the load and leaves its raw table as it was. Returns ``table_name, rows`` with the rows written per table.
    """
    create_layer(spark, layers.raw)
    paths = export_paths(csv_dir)
    counts = []
    for table in RAW_LOAD_ORDER:
        replace_table(read_export(spark, paths[table], table), f"{layers.raw}.{table}")
        counts.append((table, spark.table(f"{layers.raw}.{table}").count()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


REPORT_VIEWS = {
    "vw_patient_summary": "patient_summary",
    "vw_patient_clinical_risk": "patient_clinical_risk",
    "vw_outstanding_claims": "outstanding_claims",
    "vw_provider_visits": "provider_visits",
}


def report_frames(a: AnalyticsTables) -> dict[str, DataFrame]:
    """The four report views over a set of analytics tables."""
    return {
        "patient_summary": reports.patient_summary(a.dim_patients, a.fact_encounters, a.fact_conditions),
        "patient_clinical_risk": reports.patient_clinical_risk(a.fact_conditions, a.dim_patients),
        "outstanding_claims": reports.outstanding_claims(a.fact_claims, a.fact_claim_transactions),
        "provider_visits": reports.provider_visits(a.fact_encounters, a.dim_providers),
    }


def publish_reports(spark: SparkSession, a: AnalyticsTables, database: str) -> DataFrame:
    """Materialises the four reports into ``database`` and publishes a ``vw_*`` view over each.

    The views are catalog views over catalog tables, so other sessions can read
    them; publishing again replaces both. Sorted reports keep their order in
    the view.
    """
    create_layer(spark, database)
    return _publish_views(spark, database, _write_reports(a, database))


def _write_reports(a: AnalyticsTables, database: str) -> dict[str, str]:
    return {name: write_version(df, f"{database}.report_{name}") for name, df in report_frames(a).items()}


def _publish_views(spark: SparkSession, database: str, folders: dict[str, str]) -> DataFrame:
    counts = []
    for view, report in REPORT_VIEWS.items():
        table = f"{database}.report_{report}"
        point_table(spark, table, folders[report])
        order = {
            "patient_clinical_risk": " ORDER BY clinical_risk_rank, patient_id",
            "provider_visits": " ORDER BY total_patient_visits DESC, provider_id",
        }.get(report, "")
        publish_view(spark, f"{database}.{view}", f"SELECT * FROM {table}{order}")
        counts.append((view, spark.table(table).count()))
    return spark.createDataFrame(counts, "view_name string, rows bigint")


def publish_written(spark: SparkSession, database: str, written: AnalyticsTables, folders: dict[str, str]) -> None:
    """Points the tables of ``database`` at fully written folders, and the report views at reports on them."""
    reports_written = _write_reports(written, database)
    for name, folder in folders.items():
        point_table(spark, f"{database}.{name}", folder)
    _publish_views(spark, database, reports_written)


def refresh_warehouse(
    spark: SparkSession,
    csv_dir: str,
    as_of: _dt.date | str | None = REPORTING_DATE,
    layers: Layers = Layers(),
) -> DataFrame:
    """Full rebuild: load raw, check it, clean, check again, publish if clean.

    The raw report is kept as ``<raw>.integrity_report``; raw rows are never
    altered by cleaning. Analytics tables and reports are written in full
    before anything is published. Only when the analytics report has no
    violation are the tables and views pointed at them, which moves no data;
    otherwise the published state stays as it was. Returns
    ``table_name, rows, status`` with the rows built in this run and
    ``published`` or ``blocked``.
    """
    load_raw_layer(spark, csv_dir, layers)
    raw: RawTables = read_raw_catalog(spark, layers.raw)
    replace_table(audit.raw_integrity_report(raw), f"{layers.raw}.integrity_report")
    create_layer(spark, layers.analytics)
    folders = {name: write_version(df, f"{layers.analytics}.{name}") for name, df in build_analytics(raw, as_of).items()}
    written = AnalyticsTables(**{name: spark.read.parquet(folder) for name, folder in folders.items()})
    folders["integrity_report"] = write_version(
        audit.analytics_integrity_report(written), f"{layers.analytics}.integrity_report"
    )
    report = spark.read.parquet(folders["integrity_report"])
    total = report.where(F.col("rule") == "total").agg(F.sum("violations")).first()[0] or 0
    status = "published" if total == 0 else "blocked"
    if status == "published":
        publish_written(spark, layers.analytics, written, folders)
    rows = [(name, written.table(name).count(), status) for name in ANALYTICS_ORDER]
    return spark.createDataFrame(rows, "table_name string, rows bigint, status string")


# Layout key of each cleaned table; the provider dimension is small and left as is.
LAYOUT_KEYS = {
    "dim_patients": "id",
    "fact_encounters": "patient_id",
    "fact_conditions": "patient_id",
    "fact_claims": "id",
    "fact_claim_transactions": "claim_id",
}


def bucketed_fact_layout(
    spark: SparkSession, analytics: AnalyticsTables, database: str, buckets: int = 64
) -> DataFrame:
    """Rewrites the five large cleaned tables bucketed and sorted by their join keys.

    Returns ``table_name, layout_column, rows``; every table keeps exactly its
    rows. ``buckets`` should give buckets of a few hundred MB at the target size.
    """
    create_layer(spark, database)
    out = []
    for name, key in LAYOUT_KEYS.items():
        table = f"{database}.{name}"
        bucketed_layout(analytics.table(name), table, key, buckets)
        out.append((name, key, spark.table(table).count()))
    return spark.createDataFrame(out, "table_name string, layout_column string, rows bigint")
