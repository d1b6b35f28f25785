"""Column expressions used by every job. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from possum.functions.columns import (
    blank_to_null,
    cents_to_amount,
    clean_payment_method,
    combine_date_time,
    format_money,
    format_seconds,
    item_pairs,
    minus_interval,
    offset_minutes,
    parse_offset_timestamp,
    round_money,
    sales_date,
    sorted_item_set,
    time_bucket,
    zero_if_null,
)

__all__ = [
    "blank_to_null", "cents_to_amount", "clean_payment_method", "combine_date_time",
    "format_money", "format_seconds", "item_pairs", "minus_interval",
    "parse_offset_timestamp", "round_money", "sales_date", "sorted_item_set",
    "time_bucket", "zero_if_null",
]
