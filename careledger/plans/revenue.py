"""Revenue-cycle analyses over claims and their ledger lines.

Ledger lines are aggregated per claim (or per charge) before any join, and
the raw-ledger figures dedupe inside a hash partitioning on ``claim_id``, so
the per-charge and per-claim aggregations that follow need no further shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.functions.columns import as_of_date, cast_money, safe_divide
from careledger.plans.warehouse import REPORTING_DATE


def _sum0(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)")


def _due() -> Column:
    return F.sum("total_billed_amount").cast("decimal(22,2)") - F.sum("total_amount_paid").cast("decimal(22,2)")


def _age_bucket(age: Column) -> Column:
    return (
        F.when(age <= 30, "0-30").when(age <= 60, "31-60").when(age <= 90, "61-90")
        .when(age <= 180, "91-180").otherwise("181+")
    )


def claim_aging_buckets(outstanding: DataFrame, as_of: _dt.date | str | None = REPORTING_DATE) -> DataFrame:
    """Outstanding claims and balances by days since service: 0-30, 31-60, 61-90, 91-180, 181+."""
    age = F.datediff(as_of_date(as_of), F.col("service_date"))
    return outstanding.groupBy(_age_bucket(age).alias("bucket")).agg(
        F.count(F.lit(1)).alias("claims"),
        _sum0("outstanding_balance").alias("outstanding"),
        _due().alias("due"),
    )


def claim_aging_by_payer(
    outstanding: DataFrame, fact_claims: DataFrame, fact_encounters: DataFrame,
    as_of: _dt.date | str | None = REPORTING_DATE,
) -> DataFrame:
    """Outstanding claims and balances by age bucket and the visit's payer.

    A claim's payer is the payer of the visit it bills (``appointment_id``);
    claims without a visit (pharmacy claims) fall under payer ``none``.
    """
    visits = fact_encounters.select(F.col("id").alias("__v"), "payer")
    claims = fact_claims.select(F.col("id").alias("__k"), "appointment_id")
    with_payer = (
        outstanding.join(claims, outstanding["claim_id"] == claims["__k"], "inner")
        .join(visits, F.col("appointment_id") == visits["__v"], "left")
    )
    age = F.datediff(as_of_date(as_of), F.col("service_date"))
    return with_payer.groupBy(
        _age_bucket(age).alias("bucket"), F.coalesce(F.col("payer"), F.lit("none")).alias("payer")
    ).agg(
        F.count(F.lit(1)).alias("claims"),
        _sum0("outstanding_balance").alias("outstanding"),
        _due().alias("due"),
    )


def payment_lag(fact_claims: DataFrame, fact_claim_transactions: DataFrame) -> DataFrame:
    """Days from service to the first payment line of each paid claim, with the amount paid."""
    pays = (
        fact_claim_transactions.where((F.col("type") == "Payment") & (F.col("payments") > 0))
        .groupBy("claim_id")
        .agg(F.min("from_date").alias("first_payment_date"), _sum0("payments").alias("paid"))
    )
    claims = fact_claims.select(F.col("id").alias("__claim"), "service_date")
    return pays.join(claims, pays["claim_id"] == claims["__claim"], "inner").select(
        "claim_id",
        "service_date",
        "first_payment_date",
        F.datediff("first_payment_date", "service_date").cast("int").alias("lag_days"),
        "paid",
    )


def distinct_ledger(claim_transactions: DataFrame) -> DataFrame:
    """Distinct raw ledger lines, hash-partitioned by claim.

    Copies of a line share its id (and so its claim); deduplicating on
    ``(claim_id, id)`` keeps column pruning and reuses the claim partitioning.
    """
    return claim_transactions.repartition("claim_id").dropDuplicates(["claim_id", "id"])


def _line_time() -> Column:
    """A ledger line's ``from_date`` as an instant, its offset respected."""
    return F.col("from_date").cast("timestamp")


def _charge_latest(lines: DataFrame) -> DataFrame:
    """The running balance of each charge's latest line (greatest time, then smallest balance)."""
    bal = cast_money("outstanding")
    return lines.groupBy("claim_id", "charge_id").agg(
        F.max(F.struct(_line_time().alias("t"), (-bal).alias("neg"))).alias("__latest"),
        F.max(_line_time()).alias("__last"),
    ).select(
        "claim_id", "charge_id", (-F.col("__latest.neg")).alias("balance"), "__last"
    )


def claim_current_balance(claim_transactions: DataFrame) -> DataFrame:
    """Per claim: charges, the sum of each charge's latest running balance, and last activity.

    Unlike the outstanding-claims view each charge counts once, so a fully
    paid claim has balance 0.
    """
    charges = _charge_latest(distinct_ledger(claim_transactions))
    return charges.groupBy("claim_id").agg(
        F.count_distinct("charge_id").alias("charges"),
        _sum0("balance").alias("current_balance"),
        F.max("__last").alias("last_activity"),
    )


def claim_balance_reconciliation(claim_transactions: DataFrame) -> DataFrame:
    """Each claim's current balance against charges minus payments and adjustments."""
    lines = distinct_ledger(claim_transactions)
    zero = F.lit(0).cast("decimal(12,2)")

    def money(c: str) -> Column:
        return F.coalesce(cast_money(c), zero)

    flows = lines.groupBy("claim_id").agg(
        _sum0(F.when(F.upper("type") == "CHARGE", money("amount")).otherwise(zero)).alias("billed"),
        _sum0(money("payments")).alias("paid"),
        _sum0(money("adjustments")).alias("adjusted"),
    )
    current = _charge_latest(lines).groupBy(F.col("claim_id").alias("__claim")).agg(
        _sum0("balance").alias("current_balance")
    )
    expected = (F.col("billed") - F.col("paid") - F.col("adjusted")).cast("decimal(24,2)")
    return flows.join(current, flows["claim_id"] == current["__claim"], "inner").select(
        "claim_id",
        "billed",
        "paid",
        "adjusted",
        expected.alias("expected_balance"),
        "current_balance",
        (expected == F.col("current_balance")).alias("balanced"),
    )


def transfer_mismatches(claim_transactions: DataFrame) -> DataFrame:
    """Charges whose transfers out and in do not add up to the same money."""
    kind = F.upper("type")
    lines = distinct_ledger(claim_transactions.where(kind.isin("TRANSFEROUT", "TRANSFERIN")))
    zero = F.lit(0).cast("decimal(12,2)")
    per_charge = (
        lines.groupBy("claim_id", "charge_id")
        .agg(
            _sum0(F.when(kind == "TRANSFEROUT", F.coalesce(cast_money("transfers"), zero)).otherwise(zero)).alias("transferred_out"),
            _sum0(F.when(kind == "TRANSFERIN", F.coalesce(cast_money("amount"), zero)).otherwise(zero)).alias("transferred_in"),
        )
    )
    return per_charge.where(F.col("transferred_out") != F.col("transferred_in"))


def payment_method_mix(fact_claim_transactions: DataFrame) -> DataFrame:
    """Payment lines, money received and share of all money received per decoded method."""
    pays = fact_claim_transactions.where(F.col("type") == "Payment")
    total = pays.agg(_sum0("payments")).scalar()
    return pays.groupBy("method").agg(
        F.count(F.lit(1)).alias("lines"), _sum0("payments").alias("received")
    ).withColumn("share", safe_divide("received", total, 0.0))


def provider_revenue(fact_claims: DataFrame, fact_claim_transactions: DataFrame) -> DataFrame:
    """Claims, billed, collected and outstanding money and collection rate per billing provider."""
    per_claim = fact_claim_transactions.groupBy(F.col("claim_id").alias("__claim")).agg(
        _sum0("amount").alias("__billed"), _sum0("payments").alias("__paid"), _sum0("outstanding").alias("__out")
    )
    claims = fact_claims.select("id", "provider_id")
    joined = claims.join(per_claim, claims["id"] == per_claim["__claim"], "left")
    return joined.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("claims"),
        _sum0("__billed").alias("billed"),
        _sum0("__paid").alias("paid"),
        _sum0("__out").alias("outstanding"),
    ).withColumn("collection_rate", safe_divide("paid", "billed", 0.0))


def procedure_revenue(fact_claim_transactions: DataFrame) -> DataFrame:
    """Charge lines, units and billed money per procedure code."""
    return (
        fact_claim_transactions.where(F.col("type") == "Charge")
        .groupBy("procedure_code")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("units").cast("long").alias("units"),
            _sum0("amount").alias("billed"),
        )
        .withColumn("avg_amount", F.col("billed").cast("double") / F.col("lines"))
    )


def claim_diagnosis_counts(fact_claims: DataFrame) -> DataFrame:
    """Mentions, distinct claims and primary mentions of each diagnosis code on claims."""
    slots = F.explode(
        F.array(*[F.struct(F.lit(i).alias("slot"), F.col(f"diagnosis_{i}").alias("code")) for i in range(1, 9)])
    )
    mentions = fact_claims.select("id", slots.alias("d")).select(
        "id", F.col("d.slot").alias("slot"), F.col("d.code").alias("diagnosis_code")
    ).where(F.col("diagnosis_code") != "Unknown")
    return mentions.groupBy("diagnosis_code").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count_distinct("id").alias("claims"),
        F.count_if(F.col("slot") == 1).alias("primary_mentions"),
    )


def insurance_mix(fact_claims: DataFrame) -> DataFrame:
    """Claims, uninsured claims and claims with a secondary insurer per service year."""
    return (
        fact_claims.groupBy(F.year("service_date").cast("int").alias("service_year"))
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.count_if(F.col("primary_patient_insurance_id") == "Uninsured").alias("uninsured"),
            F.count_if(F.col("secondary_patient_insurance_id") != "Uninsured").alias("with_secondary"),
        )
        .withColumn("uninsured_share", F.col("uninsured") / F.col("claims"))
    )


# DuckDB statements (over the build and view CTEs).
CLAIM_AGING_BUCKETS_SQL = """
SELECT CASE WHEN a <= 30 THEN '0-30' WHEN a <= 60 THEN '31-60' WHEN a <= 90 THEN '61-90' WHEN a <= 180 THEN '91-180' ELSE '181+' END AS bucket,
  count(*) AS claims, CAST(sum(outstanding_balance) AS DECIMAL(22,2)) AS outstanding,
  CAST(sum(total_billed_amount) - sum(total_amount_paid) AS DECIMAL(23,2)) AS due
FROM (SELECT *, DATE '2024-06-30' - service_date AS a FROM outstanding_claims) GROUP BY 1
"""

CLAIM_AGING_BY_PAYER_SQL = """
SELECT CASE WHEN a <= 30 THEN '0-30' WHEN a <= 60 THEN '31-60' WHEN a <= 90 THEN '61-90' WHEN a <= 180 THEN '91-180' ELSE '181+' END AS bucket,
  coalesce(e.payer, 'none') AS payer, count(*) AS claims, CAST(sum(o.outstanding_balance) AS DECIMAL(22,2)) AS outstanding,
  CAST(sum(o.total_billed_amount) - sum(o.total_amount_paid) AS DECIMAL(23,2)) AS due
FROM (SELECT *, DATE '2024-06-30' - service_date AS a FROM outstanding_claims) o
JOIN fact_claims c ON c.id = o.claim_id
LEFT JOIN fact_encounters e ON e.id = c.appointment_id
GROUP BY 1, 2
"""

PAYMENT_LAG_SQL = """
SELECT c.id AS claim_id, c.service_date, min(t.from_date) AS first_payment_date,
  CAST(min(t.from_date) - c.service_date AS INTEGER) AS lag_days, CAST(sum(t.payments) AS DECIMAL(22,2)) AS paid
FROM fact_claims c JOIN fact_claim_transactions t ON t.claim_id = c.id
WHERE t.type = 'Payment' AND t.payments > 0
GROUP BY c.id, c.service_date
"""

_LEDGER = """ledger AS (
  SELECT DISTINCT * FROM claim_transactions),
latest AS (
  SELECT claim_id, charge_id, CAST(from_date AS TIMESTAMPTZ) AS t, CAST(outstanding AS DECIMAL(12,2)) AS bal,
    row_number() OVER (PARTITION BY claim_id, charge_id ORDER BY CAST(from_date AS TIMESTAMPTZ) DESC, CAST(outstanding AS DECIMAL(12,2))) AS rn
  FROM ledger),
current AS (
  SELECT claim_id, count(DISTINCT charge_id) AS charges, CAST(sum(bal) FILTER (WHERE rn = 1) AS DECIMAL(22,2)) AS current_balance,
    max(t) AS last_activity
  FROM latest GROUP BY claim_id)"""

CLAIM_CURRENT_BALANCE_SQL = f"WITH {_LEDGER} SELECT * FROM current"

CLAIM_BALANCE_RECONCILIATION_SQL = f"""WITH {_LEDGER},
flows AS (
  SELECT claim_id,
    CAST(coalesce(sum(CASE WHEN upper(type) = 'CHARGE' THEN coalesce(CAST(amount AS DECIMAL(12,2)), 0) ELSE 0 END), 0) AS DECIMAL(22,2)) AS billed,
    CAST(coalesce(sum(coalesce(CAST(payments AS DECIMAL(12,2)), 0)), 0) AS DECIMAL(22,2)) AS paid,
    CAST(coalesce(sum(coalesce(CAST(adjustments AS DECIMAL(12,2)), 0)), 0) AS DECIMAL(22,2)) AS adjusted
  FROM ledger GROUP BY claim_id)
SELECT f.claim_id, billed, paid, adjusted, CAST(billed - paid - adjusted AS DECIMAL(24,2)) AS expected_balance,
  c.current_balance, (billed - paid - adjusted) = c.current_balance AS balanced
FROM flows f JOIN current c USING (claim_id)
"""

TRANSFER_MISMATCHES_SQL = """
WITH ledger AS (SELECT DISTINCT * FROM claim_transactions),
p AS (
  SELECT claim_id, charge_id,
    CAST(sum(CASE WHEN upper(type) = 'TRANSFEROUT' THEN coalesce(CAST(transfers AS DECIMAL(12,2)), 0) ELSE 0 END) AS DECIMAL(22,2)) AS transferred_out,
    CAST(sum(CASE WHEN upper(type) = 'TRANSFERIN' THEN coalesce(CAST(amount AS DECIMAL(12,2)), 0) ELSE 0 END) AS DECIMAL(22,2)) AS transferred_in
  FROM ledger WHERE upper(type) IN ('TRANSFEROUT', 'TRANSFERIN') GROUP BY claim_id, charge_id)
SELECT * FROM p WHERE transferred_out <> transferred_in
"""

PAYMENT_METHOD_MIX_SQL = """
WITH p AS (SELECT * FROM fact_claim_transactions WHERE type = 'Payment'),
t AS (SELECT coalesce(sum(payments), 0) AS total FROM p)
SELECT method, count(*) AS lines, CAST(coalesce(sum(payments), 0) AS DECIMAL(22,2)) AS received,
  CASE WHEN t.total = 0 THEN 0.0 ELSE CAST(coalesce(sum(payments), 0) AS DOUBLE) / CAST(t.total AS DOUBLE) END AS share
FROM p, t GROUP BY method, t.total
"""

PROVIDER_REVENUE_SQL = """
WITH l AS (SELECT claim_id, sum(amount) AS b, sum(payments) AS p, sum(outstanding) AS o FROM fact_claim_transactions GROUP BY 1)
SELECT c.provider_id, count(*) AS claims, CAST(coalesce(sum(l.b), 0) AS DECIMAL(22,2)) AS billed,
  CAST(coalesce(sum(l.p), 0) AS DECIMAL(22,2)) AS paid, CAST(coalesce(sum(l.o), 0) AS DECIMAL(22,2)) AS outstanding,
  CASE WHEN coalesce(sum(l.b), 0) = 0 THEN 0.0 ELSE CAST(coalesce(sum(l.p), 0) AS DOUBLE) / CAST(sum(l.b) AS DOUBLE) END AS collection_rate
FROM fact_claims c LEFT JOIN l ON l.claim_id = c.id GROUP BY 1
"""

PROCEDURE_REVENUE_SQL = """
SELECT procedure_code, count(*) AS lines, CAST(sum(units) AS BIGINT) AS units,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS billed, CAST(coalesce(sum(amount), 0) AS DOUBLE) / count(*) AS avg_amount
FROM fact_claim_transactions WHERE type = 'Charge' GROUP BY 1
"""

CLAIM_DIAGNOSIS_COUNTS_SQL = """
WITH m AS (
  SELECT id, s.slot, s.code FROM fact_claims,
    LATERAL (VALUES (1, diagnosis_1), (2, diagnosis_2), (3, diagnosis_3), (4, diagnosis_4),
                    (5, diagnosis_5), (6, diagnosis_6), (7, diagnosis_7), (8, diagnosis_8)) s(slot, code)
  WHERE s.code <> 'Unknown')
SELECT code AS diagnosis_code, count(*) AS mentions, count(DISTINCT id) AS claims, count(*) FILTER (WHERE slot = 1) AS primary_mentions
FROM m GROUP BY 1
"""

INSURANCE_MIX_SQL = """
SELECT CAST(year(service_date) AS INTEGER) AS service_year, count(*) AS claims,
  count(*) FILTER (WHERE primary_patient_insurance_id = 'Uninsured') AS uninsured,
  count(*) FILTER (WHERE secondary_patient_insurance_id <> 'Uninsured') AS with_secondary,
  count(*) FILTER (WHERE primary_patient_insurance_id = 'Uninsured') / count(*) AS uninsured_share
FROM fact_claims GROUP BY 1
"""
