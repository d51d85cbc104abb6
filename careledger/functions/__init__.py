"""Column builders: casts, fills, decodes, name cleaning and small formulas."""

from careledger.functions.columns import (
    as_of_date,
    cast_date,
    cast_double,
    cast_integer,
    cast_money,
    decode_code,
    decode_gender,
    decode_marital,
    decode_payment_method,
    ends_with,
    fill_label,
    fill_zero,
    full_name,
    safe_divide,
    strip_digits,
    title_case,
    year_diff,
)
