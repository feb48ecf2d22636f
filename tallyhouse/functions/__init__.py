from tallyhouse.functions.columns import (
    LOWER_FIXUPS,
    NULL_KEY_TEXT,
    OUTER_SPACES,
    UPPER_FIXUPS,
    customer_status,
    lower_trim,
    money_sum,
    money_zero,
    month_start,
    surrogate_key,
    to_cents,
    to_int,
    trim_text,
    upper_trim,
    year_start,
    zero_if_null,
)

__all__ = [
    "LOWER_FIXUPS",
    "NULL_KEY_TEXT",
    "OUTER_SPACES",
    "UPPER_FIXUPS",
    "customer_status",
    "lower_trim",
    "money_sum",
    "money_zero",
    "month_start",
    "surrogate_key",
    "to_cents",
    "to_int",
    "trim_text",
    "upper_trim",
    "year_start",
    "zero_if_null",
]
