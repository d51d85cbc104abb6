"""Measures over the report views: aggregate columns usable under any grouping."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.functions.columns import as_of_date, safe_divide, year_diff
from careledger.plans.warehouse import REPORTING_DATE


def patient_age(summary: DataFrame, as_of: _dt.date | str | None = REPORTING_DATE) -> DataFrame:
    """Age at the run date as calendar-year boundaries crossed; death is ignored."""
    return summary.select(
        "patient_id", "birth_date", year_diff("birth_date", as_of_date(as_of)).alias("patient_age")
    )


def _total(col: str) -> Column:
    """Exact sum of a money-sum column, kept at ``decimal(22,2)``."""
    return F.sum(col).cast("decimal(22,2)")


def due_balance_measure() -> Column:
    """Billed minus paid over the rows in scope; adjustments are ignored."""
    return (_total("total_billed_amount") - _total("total_amount_paid")).alias("due_balance")


def collection_rate_measure() -> Column:
    """Paid over billed as a fraction in double precision; 0 when nothing was billed."""
    return safe_divide(
        F.coalesce(F.sum("total_amount_paid"), F.lit(0)),
        F.coalesce(F.sum("total_billed_amount"), F.lit(0)),
        0.0,
    ).alias("collection_rate")


def due_balance(outstanding: DataFrame, by: Sequence[str | Column] = ()) -> DataFrame:
    """Due balance overall or per slice; NULL when there are no rows."""
    return outstanding.groupBy(*by).agg(due_balance_measure())


def collection_rate(outstanding: DataFrame, by: Sequence[str | Column] = ()) -> DataFrame:
    """Collection rate overall or per slice; 0 when nothing was billed or no rows."""
    return outstanding.groupBy(*by).agg(collection_rate_measure())


def sliced_revenue_totals(outstanding: DataFrame) -> DataFrame:
    """Claims, billed, paid, due balance and collection rate per service year, plus a total row.

    The total (service_year NULL) adds up the year rows; without any claims it
    is the only row.
    """
    year = F.year("service_date").cast("int").alias("service_year")
    zero = F.lit(0).cast("decimal(22,2)")
    years = outstanding.groupBy(year).agg(
        F.count(F.lit(1)).alias("claims"),
        F.coalesce(_total("total_billed_amount"), zero).alias("billed"),
        F.coalesce(_total("total_amount_paid"), zero).alias("paid"),
    )
    total = years.agg(
        F.lit(None).cast("int").alias("service_year"),
        F.coalesce(F.sum("claims"), F.lit(0)).alias("claims"),
        F.coalesce(_total("billed"), zero).alias("billed"),
        F.coalesce(_total("paid"), zero).alias("paid"),
    )
    agg = years.unionByName(total)
    return agg.select(
        "service_year",
        "claims",
        "billed",
        "paid",
        (F.col("billed") - F.col("paid")).alias("due_balance"),
        safe_divide("paid", "billed", 0.0).alias("collection_rate"),
    )


# DuckDB statements of the measures over an ``outstanding_claims`` CTE.
DUE_BALANCE_SQL = """
SELECT CAST(sum(total_billed_amount) - sum(total_amount_paid) AS DECIMAL(23,2)) AS due_balance FROM outstanding_claims
"""

COLLECTION_RATE_SQL = """
SELECT CASE WHEN coalesce(sum(total_billed_amount), 0) = 0 THEN 0.0
            ELSE CAST(sum(total_amount_paid) AS DOUBLE) / CAST(sum(total_billed_amount) AS DOUBLE) END AS collection_rate
FROM outstanding_claims
"""

SLICED_REVENUE_TOTALS_SQL = """
SELECT CAST(year(service_date) AS INTEGER) AS service_year, CAST(count(*) AS BIGINT) AS claims,
  CAST(sum(total_billed_amount) AS DECIMAL(22,2)) AS billed, CAST(sum(total_amount_paid) AS DECIMAL(22,2)) AS paid,
  CAST(sum(total_billed_amount) - sum(total_amount_paid) AS DECIMAL(23,2)) AS due_balance,
  CASE WHEN sum(total_billed_amount) = 0 THEN 0.0
       ELSE CAST(sum(total_amount_paid) AS DOUBLE) / CAST(sum(total_billed_amount) AS DOUBLE) END AS collection_rate
FROM outstanding_claims GROUP BY ROLLUP (year(service_date))
"""

PATIENT_AGE_SQL = """
SELECT patient_id, birth_date, CAST(year(DATE '{as_of}') - year(birth_date) AS INTEGER) AS patient_age FROM patient_summary
"""
