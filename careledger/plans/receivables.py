"""What happens to billed money over time: the life of a claim, and facilities' unpaid balances.

Ledger lines are summed per claim, charge and day, or per facility and month,
before anything is ordered in time, so the ordered steps see few rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careledger.functions.columns import as_of_date, cast_money, safe_divide, utc_date
from careledger.operators.sequences import month_index
from careledger.plans.revenue import distinct_ledger
from careledger.plans.warehouse import REPORTING_DATE

def _zero() -> Column:
    return F.lit(0).cast("decimal(12,2)")


def _money(c: str) -> Column:
    return F.coalesce(cast_money(c), _zero())


def _total(c: Column) -> Column:
    return F.coalesce(F.sum(c), _zero()).cast("decimal(22,2)")


def _is(kind: str) -> Column:
    return F.upper("type") == kind


def claim_lifecycle(claim_transactions: DataFrame) -> DataFrame:
    """Billing, first and last payment, settlement and stage of every claim.

    A claim's balance at the end of a day adds up each charge's latest running
    balance. The claim is settled on the first day with a ledger line from which
    on the balance stays 0; a balance that rises again later unsettles it.
    """
    lines = distinct_ledger(claim_transactions).select(
        "claim_id", "charge_id", "type", F.col("from_date").cast("timestamp").alias("at"), utc_date("from_date").alias("day"),
        _money("outstanding").alias("balance"), _money("payments").alias("paid"),
    )
    paid_on = F.when(_is("PAYMENT") & (F.col("paid") > 0), F.col("day"))
    days = lines.groupBy("claim_id", "charge_id", "day").agg(
        # Of several lines at the same time the smallest balance counts.
        (-F.max(F.struct("at", (-F.col("balance")).alias("less")))["less"]).alias("balance"),
        F.min(F.when(_is("CHARGE"), F.col("day"))).alias("billed"),
        F.min(paid_on).alias("paid"),
    )
    charge = Window.partitionBy("claim_id", "charge_id").orderBy("day")
    change = F.col("balance") - F.coalesce(F.lag("balance").over(charge), _zero())
    daily = days.withColumn("change", change).groupBy("claim_id", "day").agg(
        F.sum("change").alias("change"), F.min("billed").alias("billed"), F.min("paid").alias("paid")
    )
    claim = Window.partitionBy("claim_id").orderBy("day")
    open_after = F.sum("change").over(claim) != 0
    # A day settles the claim if it ends with nothing open and the day before it, if any, did not.
    steps = daily.withColumn("open", open_after).withColumn("was_open", F.coalesce(F.lag("open").over(claim), F.lit(True)))
    per_claim = steps.groupBy("claim_id").agg(
        F.min("billed").alias("billed_date"),
        F.min("paid").alias("first_payment_date"),
        F.max("paid").alias("last_payment_date"),
        F.max(F.when(~F.col("open") & F.col("was_open"), F.col("day"))).alias("closed"),
        F.max(F.when(F.col("open"), F.col("day"))).alias("last_open"),
    )
    settled = F.when(F.col("last_open").isNull() | (F.col("closed") > F.col("last_open")), F.col("closed"))
    return per_claim.withColumn("settled_date", settled).select(
        "claim_id", "billed_date", "first_payment_date", "last_payment_date", "settled_date",
        F.datediff("settled_date", "billed_date").cast("int").alias("days_to_settle"),
        F.when(F.col("settled_date").isNotNull(), "settled")
        .when(F.col("first_payment_date").isNotNull(), "part_paid")
        .otherwise("unpaid").alias("stage"),
    )


def receivables_rollforward(claim_transactions: DataFrame) -> DataFrame:
    """Opening balance, billed, paid, adjusted and closing balance per facility and month.

    Each facility has a row for every month from its first ledger line to the
    last line of any facility, quiet months included.
    """
    flows = distinct_ledger(claim_transactions).groupBy("place_of_service", F.trunc(utc_date("from_date"), "month").alias("period")).agg(
        _total(F.when(_is("CHARGE"), _money("amount"))).alias("billed"),
        _total(_money("payments")).alias("paid"),
        _total(_money("adjustments")).alias("adjusted"),
    )
    # One row per facility and month with lines; the calendar between them adds the quiet months.
    last = claim_transactions.agg(F.trunc(F.max(utc_date("from_date")), "month")).scalar()
    own = Window.partitionBy("place_of_service").orderBy("period")
    until = F.coalesce(F.add_months(F.lead("period").over(own), -1), last)
    months = flows.withColumn("until", until).withColumn("month", F.explode(F.sequence("period", "until", F.expr("interval 1 month"))))
    quiet = F.col("month") != F.col("period")
    rows = months.select(
        "place_of_service", F.col("month").alias("period"), *[F.when(quiet, _zero()).otherwise(F.col(c)).cast("decimal(22,2)").alias(c) for c in ("billed", "paid", "adjusted")]
    )
    change = F.col("billed") - F.col("paid") - F.col("adjusted")
    closing = F.sum(change).over(own).cast("decimal(24,2)")
    return rows.select(
        "place_of_service", "period", (closing - change).cast("decimal(24,2)").alias("opening_balance"), "billed", "paid", "adjusted",
        closing.alias("closing_balance"),
    )


def expected_collections(claim_transactions: DataFrame, as_of: _dt.date | str | None = REPORTING_DATE) -> DataFrame:
    """Cash that the bills of each month will bring in each later month, by how earlier bills were paid.

    Bills are followed by their age in months. The share of billed money that
    comes in at an age is taken over all months' bills that have reached it.
    """
    now = month_index(as_of_date(as_of))
    day = utc_date("from_date")
    lines = distinct_ledger(claim_transactions).where(day <= as_of_date(as_of)).withColumn("month", month_index(day))
    monthly = lines.groupBy("claim_id", "month").agg(
        F.max(_is("CHARGE")).alias("bills"), _total(F.when(_is("CHARGE"), _money("amount"))).alias("billed"), _total(_money("payments")).alias("paid")
    )
    first = F.min(F.when(F.col("bills"), F.col("month"))).over(Window.partitionBy("claim_id"))
    aged = monthly.withColumn("billed_month", first).where("billed_month is not null")
    age = F.greatest(F.col("month") - F.col("billed_month"), F.lit(0)).alias("age")
    # From here on a row stands for a month of billing and an age: a few thousand rows at most.
    paid = aged.groupBy("billed_month", age).agg(F.sum("billed").alias("billed"), F.sum("paid").alias("paid"))
    billed = paid.groupBy("billed_month").agg(F.sum("billed").alias("billed"))
    reached = billed.withColumn("age", F.explode(F.sequence(F.lit(0), now - F.col("billed_month"))))
    rates = reached.groupBy("age").agg(F.sum("billed").alias("of")).join(paid.groupBy("age").agg(F.sum("paid").alias("paid")), "age", "left")
    rates = rates.select("age", safe_divide(F.coalesce("paid", _zero()), "of", 0.0).alias("rate"))
    coming = billed.join(rates, F.col("age") > now - F.col("billed_month"))

    def first_day(month: Column) -> Column:
        return F.make_date(F.floor(month / 12).cast("int"), F.pmod(month, F.lit(12)) + 1, F.lit(1))

    return coming.select(
        first_day(F.col("billed_month")).alias("billed_month"),
        first_day(F.col("billed_month") + F.col("age")).alias("payment_month"),
        (F.col("billed").cast("double") * F.col("rate")).alias("expected_payments"),
    )


# DuckDB statements over the raw ledger.
_LINES_SQL = """
l AS (SELECT claim_id, charge_id, place_of_service, upper(type) AS type, CAST(from_date AS TIMESTAMPTZ) AS at,
    CAST(CAST(from_date AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS day,
    coalesce(CAST(CAST(amount AS DECIMAL(18,4)) AS DECIMAL(12,2)), 0) AS amount, coalesce(CAST(CAST(payments AS DECIMAL(18,4)) AS DECIMAL(12,2)), 0) AS payments,
    coalesce(CAST(CAST(adjustments AS DECIMAL(18,4)) AS DECIMAL(12,2)), 0) AS adjustments,
    coalesce(CAST(CAST(outstanding AS DECIMAL(18,4)) AS DECIMAL(12,2)), 0) AS balance
  FROM (SELECT DISTINCT * FROM claim_transactions))"""

CLAIM_LIFECYCLE_SQL = f"""
WITH {_LINES_SQL},
days AS (SELECT DISTINCT claim_id, day FROM l),
latest AS (SELECT d.claim_id, d.day, l.charge_id, l.balance,
    row_number() OVER (PARTITION BY d.claim_id, d.day, l.charge_id ORDER BY l.at DESC, l.balance) AS place
  FROM days d JOIN l ON l.claim_id = d.claim_id AND l.day <= d.day),
b AS (SELECT claim_id, day, sum(balance) AS balance FROM latest WHERE place = 1 GROUP BY ALL),
s AS (SELECT b.claim_id, min(b.day) AS settled_date FROM b
  WHERE NOT EXISTS (SELECT 1 FROM b o WHERE o.claim_id = b.claim_id AND o.day >= b.day AND o.balance <> 0) GROUP BY 1),
c AS (SELECT claim_id, min(day) FILTER (WHERE type = 'CHARGE') AS billed_date, min(day) FILTER (WHERE type = 'PAYMENT' AND payments > 0) AS first_payment_date,
    max(day) FILTER (WHERE type = 'PAYMENT' AND payments > 0) AS last_payment_date FROM l GROUP BY 1)
SELECT c.*, s.settled_date, CAST(s.settled_date - c.billed_date AS INTEGER) AS days_to_settle,
  CASE WHEN s.settled_date IS NOT NULL THEN 'settled' WHEN c.first_payment_date IS NOT NULL THEN 'part_paid' ELSE 'unpaid' END AS stage
FROM c LEFT JOIN s USING (claim_id)
"""

RECEIVABLES_ROLLFORWARD_SQL = f"""
WITH {_LINES_SQL},
f AS (SELECT place_of_service, CAST(date_trunc('month', min(day)) AS DATE) AS first FROM l GROUP BY 1),
g AS (SELECT place_of_service, CAST(unnest(generate_series(first, (SELECT date_trunc('month', max(day)) FROM l), INTERVAL 1 MONTH)) AS DATE) AS period FROM f),
m AS (SELECT g.place_of_service, g.period, coalesce(sum(amount) FILTER (WHERE type = 'CHARGE'), 0) AS billed,
    coalesce(sum(payments), 0) AS paid, coalesce(sum(adjustments), 0) AS adjusted
  FROM g LEFT JOIN l ON l.place_of_service = g.place_of_service AND date_trunc('month', l.day) = g.period GROUP BY ALL),
r AS (SELECT *, sum(billed - paid - adjusted) OVER (PARTITION BY place_of_service ORDER BY period) AS closing FROM m)
SELECT place_of_service, period, CAST(closing - billed + paid + adjusted AS DECIMAL(24,2)) AS opening_balance, CAST(billed AS DECIMAL(22,2)) AS billed,
  CAST(paid AS DECIMAL(22,2)) AS paid, CAST(adjusted AS DECIMAL(22,2)) AS adjusted, CAST(closing AS DECIMAL(24,2)) AS closing_balance FROM r
"""

EXPECTED_COLLECTIONS_SQL = f"""
WITH {_LINES_SQL},
p AS (SELECT * FROM l WHERE day <= DATE '2024-06-30'),
c AS (SELECT claim_id, date_trunc('month', min(day)) AS billed_month FROM p WHERE type = 'CHARGE' GROUP BY 1),
a AS (SELECT c.billed_month, greatest(date_diff('month', c.billed_month, date_trunc('month', p.day)), 0) AS age,
    CASE WHEN type = 'CHARGE' THEN amount ELSE 0 END AS billed, payments AS paid FROM p JOIN c USING (claim_id)),
b AS (SELECT billed_month, sum(billed) AS billed, date_diff('month', billed_month, DATE '2024-06-01') AS reached FROM a GROUP BY 1),
ages AS (SELECT unnest(generate_series(0, (SELECT max(reached) FROM b))) AS age),
r AS (SELECT age, (SELECT coalesce(sum(paid), 0) FROM a WHERE a.age = ages.age) AS paid, (SELECT sum(billed) FROM b WHERE reached >= ages.age) AS billed FROM ages)
SELECT CAST(b.billed_month AS DATE) AS billed_month, CAST(b.billed_month + to_months(CAST(r.age AS INTEGER)) AS DATE) AS payment_month,
  CAST(b.billed AS DOUBLE) * CASE WHEN r.billed = 0 THEN 0 ELSE CAST(r.paid AS DOUBLE) / CAST(r.billed AS DOUBLE) END AS expected_payments
FROM b JOIN r ON r.age > b.reached
"""
