"""Column builders used by the table builds, views and measures.

Every builder returns a JVM-side ``Column`` expression, so it stays inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cast_date(c: ColumnOrName) -> Column:
    """Calendar date written at the start of ISO date or timestamp text.

    The text is cast straight to ``date``, so any time of day and offset after
    the date are ignored and the session time zone plays no part.
    """
    return _col(c).cast("date")


def utc_date(c: ColumnOrName) -> Column:
    """Calendar date in UTC of timestamp text with an offset, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c).cast("timestamp")) / 86400).cast("int"))


def cast_money(c: ColumnOrName) -> Column:
    """Money text to ``decimal(12,2)``, rounding halves away from zero."""
    return _col(c).cast("decimal(12,2)")


def cast_double(c: ColumnOrName) -> Column:
    """Coordinate text to ``double``."""
    return _col(c).cast("double")


def cast_integer(c: ColumnOrName, width: str = "int") -> Column:
    """Integer text to ``smallint``, ``int`` or ``bigint``; fractions and overflow are errors."""
    return _col(c).cast(width)


def try_cast(c: ColumnOrName, type_name: str) -> Column:
    """The same cast, giving NULL instead of an error for text that does not parse."""
    return _col(c).try_cast(type_name)


def fill_label(c: ColumnOrName, label: str = "Unknown") -> Column:
    """NULL becomes ``label``; an empty string stays empty."""
    return F.coalesce(_col(c), F.lit(label))


def fill_zero(c: ColumnOrName) -> Column:
    """NULL becomes 0, keeping the column's numeric type."""
    return F.coalesce(_col(c), F.lit(0))


def strip_digits(c: ColumnOrName) -> Column:
    """Removes every ASCII digit, then trims outer spaces. NULL stays NULL."""
    return F.trim(F.regexp_replace(_col(c), "[0-9]", ""))


# Single-letter codes of marital status and gender, and their labels.
MARITAL_LABELS = {"S": "Single", "M": "Married", "D": "Divorced", "W": "Widowed"}
GENDER_LABELS = {"M": "Male", "F": "Female"}

# Payment-method codes and their labels; matching is case-sensitive.
PAYMENT_METHOD_LABELS = {
    "CHECK": "Check",
    "ECHECK": "E-Check",
    "CC": "Credit Card",
    "CASH": "Cash",
    "COPAY": "Copay",
}


def decode_code(c: ColumnOrName, mapping: dict[str, str], default: str = "Unknown") -> Column:
    """Upper-cases the code and looks it up; anything else, or NULL, gives ``default``."""
    key = F.upper(_col(c))
    out = None
    for code, label in mapping.items():
        out = F.when(key == code, label) if out is None else out.when(key == code, label)
    return out.otherwise(default)


def decode_marital(c: ColumnOrName) -> Column:
    return decode_code(c, MARITAL_LABELS)


def decode_gender(c: ColumnOrName) -> Column:
    return decode_code(c, GENDER_LABELS)


def decode_payment_method(c: ColumnOrName) -> Column:
    """Case-sensitive decode of a payment method; NULL is Unknown, anything else Other."""
    col = _col(c)
    out = None
    for code, label in PAYMENT_METHOD_LABELS.items():
        out = F.when(col == code, label) if out is None else out.when(col == code, label)
    return out.when(col.isNull(), "Unknown").otherwise("Other")


# A maximal run of Unicode letters and digits, or a maximal run of anything else.
_WORD_OR_GAP = r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+"


def title_case(c: ColumnOrName) -> Column:
    """Upper-cases the first character of each run of letters and digits, lower-cases the rest.

    A word starts after any character that is not a letter or digit, so
    ``o'KEEFE smith-JONES`` gives ``O'Keefe Smith-Jones``; ``F.initcap`` only
    starts words after spaces. NULL stays NULL.
    """
    col = _col(c)
    runs = F.regexp_extract_all(col, F.lit(_WORD_OR_GAP), 0)
    cased = F.transform(
        runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))
    )
    return F.when(col.isNotNull(), F.array_join(cased, ""))


def full_name(first: ColumnOrName, middle: ColumnOrName, last: ColumnOrName) -> Column:
    """``first middle last`` trimmed; the middle part is skipped when NULL.

    NULL if the first or last name is NULL. An empty middle name leaves two spaces.
    """
    sp = F.lit(" ")
    return F.trim(
        F.concat(_col(first), sp, F.coalesce(F.concat(_col(middle), sp), F.lit("")), _col(last))
    )


def ends_with(c: ColumnOrName, suffix: str) -> Column:
    """Case-sensitive suffix test (a ``LIKE '%suffix'``)."""
    return _col(c).endswith(suffix)


def as_of_date(as_of: _dt.date | str | None = None) -> Column:
    """The run date: ``current_date()`` unless a date is pinned."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def year_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Calendar-year boundaries crossed between two dates (month and day ignored)."""
    return (F.year(_col(end)) - F.year(_col(start))).cast("int")


def safe_divide(a: ColumnOrName, b: ColumnOrName, fallback: float | None = 0.0) -> Column:
    """``a / b`` as a double; ``fallback`` when ``b`` is zero or NULL."""
    num = _col(a).cast("double")
    den = _col(b).cast("double")
    return F.when(den.isNull() | (den == 0), F.lit(fallback).cast("double")).otherwise(num / den)
