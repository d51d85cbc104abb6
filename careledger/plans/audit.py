"""Data-quality audits of the raw and analytics layers.

Each audit is a distributed job; what it returns is a per-rule, per-table or
per-violation listing, never the tables themselves.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.functions.columns import as_of_date, cast_date, strip_digits
from careledger.operators.materialize import materialize
from careledger.operators.quality import any_null, castability, integrity_report, null_counts
from careledger.operators.relational import anti_join_salted, join_salted, semi_join_salted, top_keys
from careledger.plans.warehouse import REPORTING_DATE, AnalyticsTables, kept_encounter_ids, kept_patient_ids
from careledger.schemas import (
    ANALYTICS_PRIMARY_KEYS,
    ANALYTICS_REFERENCES,
    ANALYTICS_REQUIRED,
    RAW_CASTS,
    RAW_COLUMNS,
    RAW_PRIMARY_KEYS,
    RAW_REFERENCES,
    RAW_REQUIRED,
)
from careledger.sources.raw import RawTables


def raw_integrity_report(raw: RawTables) -> DataFrame:
    """The 29 key, required-column and reference rules of the raw layer, with violation counts."""
    return integrity_report(dict(raw.items()), RAW_PRIMARY_KEYS, RAW_REQUIRED, RAW_REFERENCES)


def analytics_integrity_report(analytics: AnalyticsTables) -> DataFrame:
    """The same 29 rules on the analytics layer, plus a total row (``all``, ``total``)."""
    report = integrity_report(
        dict(analytics.items()), ANALYTICS_PRIMARY_KEYS, ANALYTICS_REQUIRED, ANALYTICS_REFERENCES
    )
    total = report.agg(F.sum("violations").cast("long").alias("violations")).select(
        F.lit("all").alias("table_name"), F.lit("total").alias("rule"), F.lit("").alias("column_name"), "violations"
    )
    return report.unionByName(total)


def key_text(cols: list[str]) -> F.Column:
    """A key as text: its parts joined by ``|``, NULL as an empty part."""
    return F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in cols])


def primary_key_violations(raw: RawTables) -> DataFrame:
    """Every raw key value held by several rows or with a NULL part, with copies and distinct rows."""
    parts = []
    for table, cols in RAW_PRIMARY_KEYS:
        df = raw.table(table)
        groups = df.groupBy(*cols).agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.struct(*[F.col(c) for c in df.columns])).alias("distinct_rows"),
        ).withColumn("has_null", any_null(cols))
        parts.append(
            groups.where((F.col("copies") > 1) | F.col("has_null")).select(
                F.lit(table).alias("table_name"), key_text(cols).alias("key_value"),
                F.col("copies").cast("long"), F.col("distinct_rows").cast("long"), "has_null",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def required_field_nulls(raw: RawTables) -> DataFrame:
    """NULL counts of the columns each raw table declares required, beside the table's row count."""
    by_table: dict[str, list[str]] = {}
    for t, c in RAW_REQUIRED:
        by_table.setdefault(t, []).append(c)
    parts = [null_counts(raw.table(t), cols).select(F.lit(t).alias("table_name"), "*") for t, cols in by_table.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# References listed for quarantine: the raw rules plus ledger lines to their claim.
QUARANTINE_REFERENCES = RAW_REFERENCES + [("claim_transactions", "claim_id", "claims")]
CHILD_KEYS = {t: cols for t, cols in RAW_PRIMARY_KEYS}
#: Up to so many missing values are sent to every task, which spares the child rows a shuffle.
BROADCAST_VALUES = 200_000


def foreign_key_violations(raw: RawTables) -> DataFrame:
    """Every raw child row whose non-NULL reference has no parent, once per distinct occurrence.

    All references are checked together: one count over referenced values and
    parent ids finds the values without a parent, and only these meet the child
    rows. No list of parent ids is ever gathered on the driver.
    """
    children = reduce(DataFrame.unionByName, [
        raw.table(table).where(F.col(fk).isNotNull()).select(
            F.lit(table).alias("table_name"), F.lit(fk).alias("column_name"), F.lit(parent).alias("parent"),
            key_text(CHILD_KEYS[table]).alias("child_key"), F.col(fk).alias("missing_value"),
        )
        for table, fk, parent in QUARANTINE_REFERENCES
    ])
    parents = reduce(DataFrame.unionByName, [
        raw.table(parent).select(F.lit(parent).alias("parent"), F.col("id").alias("missing_value"), F.lit(True).alias("known"))
        for parent in dict.fromkeys(parent for _, _, parent in QUARANTINE_REFERENCES)
    ])
    value = ["parent", "missing_value"]
    values = children.select(*value, F.lit(False).alias("known")).unionByName(parents)
    missing = materialize(values.groupBy(*value).agg(F.bool_or("known").alias("known")).where("not known").drop("known"))
    return (
        children.join(F.broadcast(missing) if missing.count() <= BROADCAST_VALUES else missing, value)
        .groupBy("table_name", "column_name", "child_key", "missing_value")
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def castability_report(raw: RawTables) -> DataFrame:
    """For every column the typed layer casts, the non-NULL values the cast would reject."""
    parts = [castability(raw.table(t), t, casts) for t, casts in RAW_CASTS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_row_report(raw: RawTables) -> DataFrame:
    """Rows, distinct rows, repeated rows and extra copies per raw table (NULL equals NULL)."""
    parts = []
    for table in RAW_COLUMNS:
        groups = raw.table(table).groupBy(*RAW_COLUMNS[table]).agg(F.count(F.lit(1)).alias("__n"))
        parts.append(
            groups.agg(
                F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.count_if(F.col("__n") > 1).alias("repeated_groups"),
            ).select(
                F.lit(table).alias("table_name"), "rows", "distinct_rows", "repeated_groups",
                (F.col("rows") - F.col("distinct_rows")).alias("extra_copies"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cleaning_drop_audit(raw: RawTables, as_of: _dt.date | str | None = REPORTING_DATE) -> DataFrame:
    """Every raw row that did not reach the analytics layer, by table and first reason.

    Reasons, in order: a whole-row repeat beyond the first copy, a NULL birth
    date, a future birth date, a missing patient, a missing provider, a
    missing visit.
    """
    day = as_of_date(as_of)
    patient_ids = kept_patient_ids(raw.patients, as_of)
    provider_ids = raw.providers.select("id")
    counts: list[DataFrame] = []

    def tally(df: DataFrame, table: str, reason: str) -> None:
        counts.append(df.agg(F.count(F.lit(1)).cast("long").alias("dropped")).select(
            F.lit(table).alias("table_name"), F.lit(reason).alias("reason"), "dropped"))

    def repeats(table: str) -> DataFrame:
        df = raw.table(table)
        counts.append(
            df.groupBy(*df.columns).agg((F.count(F.lit(1)) - 1).alias("__extra"))
            .agg(F.coalesce(F.sum("__extra"), F.lit(0)).cast("long").alias("dropped"))
            .select(F.lit(table).alias("table_name"), F.lit("repeat").alias("reason"), "dropped")
        )
        return df.distinct()

    def check(rows: DataFrame, table: str, col: str, parent_keys: DataFrame, reason: str) -> DataFrame:
        hot = top_keys(raw.table(table), col, 32)
        tally(anti_join_salted(rows, col, parent_keys, hot), table, reason)
        return semi_join_salted(rows, col, parent_keys, hot)

    p = repeats("patients")
    birth = cast_date("birthdate")
    tally(p.where(F.col("birthdate").isNull()), "patients", "birth_null")
    tally(p.where(birth > day), "patients", "birth_future")
    repeats("providers")
    repeats("claim_transactions")

    e = repeats("encounters")
    e = check(e, "encounters", "patient", patient_ids, "patient_missing")
    check(e, "encounters", "provider", provider_ids, "provider_missing")

    encounter_ids = kept_encounter_ids(raw.encounters, patient_ids, provider_ids)
    c = repeats("conditions")
    c = check(c, "conditions", "patient_id", patient_ids, "patient_missing")
    check(c, "conditions", "encounter_id", encounter_ids, "encounter_missing")

    k = repeats("claims")
    k = check(k, "claims", "patient_id", patient_ids, "patient_missing")
    check(k, "claims", "provider_id", provider_ids, "provider_missing")

    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out.where(F.col("dropped") > 0)


def duplicate_patient_candidates(patients: DataFrame) -> DataFrame:
    """Pairs of distinct patient ids sharing a non-NULL ssn or a (first, last, birth date) key.

    Names are cleaned as in the patient dimension and lower-cased. Ids are
    reduced to distinct (id, rule, key) first, so repeated rows of one id,
    however many, form no pair and add no work.
    """
    name_key = F.concat_ws(
        "\u0001", F.lower(strip_digits("first")), F.lower(strip_digits("last")), F.col("birthdate")
    )
    has_name_key = F.col("first").isNotNull() & F.col("last").isNotNull() & F.col("birthdate").isNotNull()
    keys = (
        patients.select(
            "id",
            F.explode(
                F.array(
                    F.struct(F.lit("ssn").alias("rule"), F.col("ssn").alias("key")),
                    F.struct(F.lit("name").alias("rule"), F.when(has_name_key, name_key).alias("key")),
                )
            ).alias("k"),
        )
        .select("id", "k.rule", "k.key")
        .where(F.col("key").isNotNull())
        .distinct()
    )
    a = keys.alias("a")
    b = keys.alias("b")
    pairs = a.join(
        b, (F.col("a.rule") == F.col("b.rule")) & (F.col("a.key") == F.col("b.key")) & (F.col("a.id") < F.col("b.id"))
    ).select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"), F.col("a.rule").alias("rule"))
    return pairs.groupBy("id_a", "id_b").agg(
        F.max(F.col("rule") == "ssn").alias("same_ssn"),
        F.max(F.col("rule") == "name").alias("same_name_birth"),
    )


def encounter_date_anomalies(
    encounters: DataFrame, patients: DataFrame, as_of: _dt.date | str | None = REPORTING_DATE
) -> DataFrame:
    """Visits dated before birth, after death, after the run date, or ending before they start."""
    visits = encounters.select("id", "patient", "start", "stop").distinct()
    people = patients.select(
        "id", cast_date("birthdate").alias("__birth"), cast_date("deathdate").alias("__death")
    ).distinct()
    hot = top_keys(encounters, "patient", 32)
    joined = join_salted(visits, "patient", people, "id", "left", hot)
    start = cast_date("start")
    start_ts = F.col("start").cast("timestamp")
    stop_ts = F.col("stop").cast("timestamp")

    def flag(c: F.Column) -> F.Column:
        return F.coalesce(c, F.lit(False))

    flagged = joined.select(
        F.col("id").alias("encounter_id"),
        F.col("patient").alias("patient_id"),
        start.alias("start_date"),
        flag(start < F.col("__birth")).alias("before_birth"),
        flag(start > F.col("__death")).alias("after_death"),
        flag(start > as_of_date(as_of)).alias("future"),
        flag(stop_ts < start_ts).alias("stop_before_start"),
    )
    return flagged.where(F.col("before_birth") | F.col("after_death") | F.col("future") | F.col("stop_before_start"))


# DuckDB statements of the audits, written out from the rule lists above.
def _integrity_sql(primary_keys, required, references) -> str:
    parts = []
    for t, cols in primary_keys:
        nulls = " OR ".join(f"{c} IS NULL" for c in cols)
        parts.append(
            f"SELECT '{t}' AS table_name, 'pk' AS rule, '{','.join(cols)}' AS column_name, "
            f"CAST(coalesce(sum(CASE WHEN {nulls} THEN n WHEN n > 1 THEN 1 ELSE 0 END), 0) AS BIGINT) AS violations "
            f"FROM (SELECT {', '.join(cols)}, count(*) AS n FROM {t} GROUP BY ALL)"
        )
    for t, c in required:
        parts.append(f"SELECT '{t}', 'not_null', '{c}', CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) FROM {t}")
    for t, fk, parent in references:
        parts.append(
            f"SELECT '{t}', 'fk', '{fk}', CAST(count(*) AS BIGINT) FROM {t} "
            f"WHERE {fk} IS NOT NULL AND {fk} NOT IN (SELECT id FROM {parent} WHERE id IS NOT NULL)"
        )
    return "\nUNION ALL\n".join(parts)


RAW_INTEGRITY_REPORT_SQL = _integrity_sql(RAW_PRIMARY_KEYS, RAW_REQUIRED, RAW_REFERENCES)

ANALYTICS_INTEGRITY_REPORT_SQL = (
    "WITH r AS (" + _integrity_sql(ANALYTICS_PRIMARY_KEYS, ANALYTICS_REQUIRED, ANALYTICS_REFERENCES) + ")\n"
    "SELECT * FROM r UNION ALL SELECT 'all', 'total', '', CAST(sum(violations) AS BIGINT) FROM r"
)

REQUIRED_FIELD_NULLS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) AS nulls, "
    f"CAST(count(*) AS BIGINT) AS rows FROM {t}"
    for t, c in RAW_REQUIRED
)

DUPLICATE_ROW_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows, "
    f"count(*) FILTER (WHERE n > 1) AS repeated_groups, CAST(sum(n) - count(*) AS BIGINT) AS extra_copies "
    f"FROM (SELECT count(*) AS n FROM {t} GROUP BY {', '.join(chr(34) + c + chr(34) for c in RAW_COLUMNS[t])})"
    for t in RAW_COLUMNS
)

PRIMARY_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, concat_ws('|', {', '.join(f'coalesce({c}, {chr(39)}{chr(39)})' for c in cols)}) AS key_value, "
    f"count(*) AS copies, count(DISTINCT {t}) AS distinct_rows, ({' OR '.join(f'{c} IS NULL' for c in cols)}) AS has_null "
    f"FROM {t} GROUP BY {', '.join(cols)} HAVING count(*) > 1 OR ({' OR '.join(f'{c} IS NULL' for c in cols)})"
    for t, cols in RAW_PRIMARY_KEYS
)

FOREIGN_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{fk}' AS column_name, "
    f"concat_ws('|', {', '.join(f'coalesce({c}, {chr(39)}{chr(39)})' for c in CHILD_KEYS[t])}) AS child_key, "
    f"{fk} AS missing_value, count(*) AS copies FROM {t} "
    f"WHERE {fk} IS NOT NULL AND {fk} NOT IN (SELECT id FROM {parent} WHERE id IS NOT NULL) GROUP BY 3, 4"
    for t, fk, parent in QUARANTINE_REFERENCES
)

CLEANING_DROP_AUDIT_SQL = """
WITH kp AS (SELECT id FROM patients WHERE CAST(left(birthdate, 10) AS DATE) <= DATE '2024-06-30'),
ke AS (SELECT id FROM encounters WHERE patient IN (SELECT id FROM kp) AND provider IN (SELECT id FROM providers)),
dp AS (SELECT DISTINCT * FROM patients), de AS (SELECT DISTINCT * FROM encounters),
dc AS (SELECT DISTINCT * FROM conditions), dk AS (SELECT DISTINCT * FROM claims),
r AS (
  SELECT 'patients' AS table_name, 'repeat' AS reason, (SELECT count(*) FROM patients) - (SELECT count(*) FROM dp) AS dropped
  UNION ALL SELECT 'providers', 'repeat', (SELECT count(*) FROM providers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM providers))
  UNION ALL SELECT 'claim_transactions', 'repeat', (SELECT count(*) FROM claim_transactions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM claim_transactions))
  UNION ALL SELECT 'encounters', 'repeat', (SELECT count(*) FROM encounters) - (SELECT count(*) FROM de)
  UNION ALL SELECT 'conditions', 'repeat', (SELECT count(*) FROM conditions) - (SELECT count(*) FROM dc)
  UNION ALL SELECT 'claims', 'repeat', (SELECT count(*) FROM claims) - (SELECT count(*) FROM dk)
  UNION ALL SELECT 'patients', 'birth_null', count(*) FROM dp WHERE birthdate IS NULL
  UNION ALL SELECT 'patients', 'birth_future', count(*) FROM dp WHERE CAST(left(birthdate, 10) AS DATE) > DATE '2024-06-30'
  UNION ALL SELECT 'encounters', 'patient_missing', count(*) FROM de WHERE patient IS NULL OR patient NOT IN (SELECT id FROM kp)
  UNION ALL SELECT 'encounters', 'provider_missing', count(*) FROM de WHERE patient IN (SELECT id FROM kp)
    AND (provider IS NULL OR provider NOT IN (SELECT id FROM providers))
  UNION ALL SELECT 'conditions', 'patient_missing', count(*) FROM dc WHERE patient_id IS NULL OR patient_id NOT IN (SELECT id FROM kp)
  UNION ALL SELECT 'conditions', 'encounter_missing', count(*) FROM dc WHERE patient_id IN (SELECT id FROM kp)
    AND (encounter_id IS NULL OR encounter_id NOT IN (SELECT id FROM ke))
  UNION ALL SELECT 'claims', 'patient_missing', count(*) FROM dk WHERE patient_id IS NULL OR patient_id NOT IN (SELECT id FROM kp)
  UNION ALL SELECT 'claims', 'provider_missing', count(*) FROM dk WHERE patient_id IN (SELECT id FROM kp)
    AND (provider_id IS NULL OR provider_id NOT IN (SELECT id FROM providers)))
SELECT table_name, reason, CAST(dropped AS BIGINT) AS dropped FROM r WHERE dropped > 0
"""

DUPLICATE_PATIENT_CANDIDATES_SQL = """
WITH k AS (
  SELECT DISTINCT id, 'ssn' AS rule, ssn AS key FROM patients WHERE ssn IS NOT NULL
  UNION
  SELECT DISTINCT id, 'name', lower(trim(regexp_replace("first", '[0-9]', '', 'g'))) || chr(1) ||
    lower(trim(regexp_replace("last", '[0-9]', '', 'g'))) || chr(1) || birthdate
  FROM patients WHERE "first" IS NOT NULL AND "last" IS NOT NULL AND birthdate IS NOT NULL)
SELECT a.id AS id_a, b.id AS id_b, bool_or(a.rule = 'ssn') AS same_ssn, bool_or(a.rule = 'name') AS same_name_birth
FROM k a JOIN k b ON a.rule = b.rule AND a.key = b.key AND a.id < b.id
GROUP BY 1, 2
"""

ENCOUNTER_DATE_ANOMALIES_SQL = """
WITH v AS (SELECT DISTINCT id, patient, start, stop FROM encounters),
p AS (SELECT DISTINCT id, CAST(left(birthdate, 10) AS DATE) AS b, CAST(left(deathdate, 10) AS DATE) AS d FROM patients),
f AS (
  SELECT v.id AS encounter_id, v.patient AS patient_id, CAST(left(v.start, 10) AS DATE) AS start_date,
    coalesce(CAST(left(v.start, 10) AS DATE) < p.b, false) AS before_birth,
    coalesce(CAST(left(v.start, 10) AS DATE) > p.d, false) AS after_death,
    coalesce(CAST(left(v.start, 10) AS DATE) > DATE '2024-06-30', false) AS future,
    coalesce(CAST(v.stop AS TIMESTAMPTZ) < CAST(v.start AS TIMESTAMPTZ), false) AS stop_before_start
  FROM v LEFT JOIN p ON p.id = v.patient)
SELECT * FROM f WHERE before_birth OR after_death OR future OR stop_before_start
"""
