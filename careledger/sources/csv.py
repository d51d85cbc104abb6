"""Loading the comma-separated exports into the all-text raw layer.

Each export has a header row and binds columns by position to its fixed
all-text schema; nothing is inferred. An unquoted empty field reads as NULL
and a quoted empty field (``""``) as an empty string, doubled quotes escape a
quote, quoted commas and newlines survive, and outer spaces are kept. A row
with too few or too many fields fails the file's load.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from careledger.schemas import RAW_COLUMNS, RAW_FILES, RAW_LOAD_ORDER, raw_schema

# A NULL marker that never occurs in the exports, so that only an unquoted
# empty field reads as NULL and a quoted one stays an empty string.
_NULL_MARKER = "\u0001"

READ_OPTIONS = {
    "header": "true",
    "mode": "FAILFAST",
    "escape": '"',
    "nullValue": _NULL_MARKER,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "true",
}

#: Rows of one part of an export, at most: quoted newlines keep a part from being split when it is read.
ROWS_PER_PART = 200_000

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_export(spark: SparkSession, path: str, table: str, multi_line: bool = True) -> DataFrame:
    """One export read with its table's fixed all-text schema, columns in raw order.

    ``multi_line`` allows quoted newlines; it also stops Spark from splitting
    one file across tasks, so exports meant for large loads should be written
    as many files (a folder of parts), which still load in parallel.
    """
    return (
        spark.read.schema(raw_schema(table))
        .options(**READ_OPTIONS)
        .option("multiLine", "true" if multi_line else "false")
        .csv(path)
        .select(*RAW_COLUMNS[table])
    )


def write_export(df: DataFrame, path: str, compression: str = "none") -> None:
    """Writes a raw table as a comma-separated export in the same dialect (a folder of parts, ``gzip`` if asked for)."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).option("maxRecordsPerFile", ROWS_PER_PART).csv(path, compression=compression)


def export_paths(csv_dir: str) -> dict[str, str]:
    """Path of each table's export inside ``csv_dir``."""
    return {t: os.path.join(csv_dir, RAW_FILES[t]) for t in RAW_LOAD_ORDER}
