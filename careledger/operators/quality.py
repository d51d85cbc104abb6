"""Integrity checks as distributed jobs that return violations.

Parquet tables hold no constraints, so each key rule of a layer is evaluated
by a DataFrame job: primary keys by grouping on the key, required columns by
one counting pass per table, and references by a left anti join to the parent
ids. Only the per-rule counts are small enough to collect.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.operators.relational import anti_join_salted, top_keys

REPORT_COLUMNS = ["table_name", "rule", "column_name", "violations"]


def any_null(cols: Sequence[str]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.col(c).isNull()
    return out


def check_primary_key(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """One report row: key values held by more than one row, plus rows with a NULL key part."""
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__rows")).withColumn("__null", any_null(cols))
    violations = F.sum(
        F.when(F.col("__null"), F.col("__rows")).when(F.col("__rows") > 1, F.lit(1)).otherwise(F.lit(0))
    )
    return groups.agg(F.coalesce(violations, F.lit(0)).cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit("pk").alias("rule"), F.lit(",".join(cols)).alias("column_name"),
        "violations",
    )


def null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column_name, nulls, rows`` for each listed column, from one pass over ``df``."""
    agg = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)],
    )
    rows = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("nulls")) for i, c in enumerate(cols)])
    )
    return agg.select(rows.alias("__r"), "__rows").select(
        "__r.column_name", F.col("__r.nulls").cast("long").alias("nulls"), F.col("__rows").cast("long").alias("rows")
    )


def check_not_null(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """One report row per required column: rows where it is NULL."""
    return null_counts(df, cols).select(
        F.lit(table).alias("table_name"), F.lit("not_null").alias("rule"), "column_name",
        F.col("nulls").alias("violations"),
    )


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str = "id", hot_keys: int = 32) -> DataFrame:
    """Child rows whose non-NULL ``fk`` matches no parent ``pk``; a NULL reference passes."""
    referencing = child.where(F.col(fk).isNotNull())
    hot = top_keys(child, fk, hot_keys) if hot_keys > 0 else None
    return anti_join_salted(referencing, fk, parent.select(pk), hot, salt_by=child.columns)


def check_foreign_key(
    child: DataFrame, table: str, fk: str, parent: DataFrame, pk: str = "id"
) -> DataFrame:
    """One report row: child rows with a non-NULL reference that has no parent.

    Rows are counted per referenced value before the join, so a value that many
    rows share reaches it as one row from each task.
    """
    values = child.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("__value")).agg(F.count(F.lit(1)).alias("__rows"))
    missing = values.join(parent.select(F.col(pk).alias("__id")), F.col("__value") == F.col("__id"), "left_anti")
    return missing.agg(F.coalesce(F.sum("__rows"), F.lit(0)).cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit("fk").alias("rule"), F.lit(fk).alias("column_name"), "violations"
    )


def integrity_report(
    tables: Mapping[str, DataFrame],
    primary_keys: Sequence[tuple[str, Sequence[str]]],
    required: Sequence[tuple[str, str]],
    references: Sequence[tuple[str, str, str]],
) -> DataFrame:
    """Every rule of a layer with its violation count, zero counts included.

    Required columns of one table are counted in a single pass; each key and
    reference rule is its own aggregation. Rows come in rule order: keys,
    required columns, references.
    """
    parts: list[DataFrame] = [check_primary_key(tables[t], t, cols) for t, cols in primary_keys]
    by_table: dict[str, list[str]] = {}
    for t, c in required:
        by_table.setdefault(t, []).append(c)
    parts += [check_not_null(tables[t], t, cols) for t, cols in by_table.items()]
    parts += [
        check_foreign_key(tables[t], t, fk, tables[parent]) for t, fk, parent in references
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def castability(df: DataFrame, table: str, casts: Sequence[tuple[str, str]]) -> DataFrame:
    """Per cast column: non-NULL text values that the typed cast rejects, and the smallest one.

    ``try_cast`` applies the same parsing rules as the strict cast of the typed
    build, giving NULL where the strict cast would raise. Types are written in
    Spark's simple form (``int``, ``decimal(12,2)``). One pass per table.
    """
    def bad(c: str, t: str) -> Column:
        return F.col(c).isNotNull() & F.col(c).try_cast(t).isNull()

    agg = df.agg(
        *[F.count_if(bad(c, t)).alias(f"__b{i}") for i, (c, t) in enumerate(casts)],
        *[F.min(F.when(bad(c, t), F.col(c))).alias(f"__e{i}") for i, (c, t) in enumerate(casts)],
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"), F.lit(t).alias("target_type"),
                    F.col(f"__b{i}").cast("long").alias("bad_values"), F.col(f"__e{i}").alias("example"),
                )
                for i, (c, t) in enumerate(casts)
            ]
        )
    )
    return agg.select(rows.alias("__r")).select(F.lit(table).alias("table_name"), "__r.*")

