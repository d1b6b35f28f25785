"""Scalar column functions for money, time, text and item sets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode space separators (category Zs: U+0020, U+00A0,
# U+2000..U+200A, U+3000, ...). Tabs are not in Zs and are kept on purpose.
_EDGE_SPACES = r"^\p{Zs}+|\p{Zs}+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents_to_amount(cents: Column | str) -> Column:
    """Integer cents to dollars as ``decimal(10,2)``.

    Dividing in a wider decimal keeps every amount exact; only the result is
    narrowed, and ANSI mode makes an amount that does not fit an error.
    """
    return (_col(cents).cast("decimal(12,0)") / F.lit(100)).cast("decimal(10,2)")


def combine_date_time(date: Column | str, time_text: Column | str) -> Column:
    """A date and an ``HH:mm:ss`` text joined into one zone-less timestamp.

    ``concat`` keeps a missing time as NULL instead of silently dropping it.
    """
    return F.concat(_col(date).cast("string"), F.lit(" "), _col(time_text)).cast("timestamp_ntz")


def parse_offset_timestamp(text: Column | str) -> Column:
    """Local time with a UTC offset to the zone-less UTC instant.

    ``2026-04-01 23:30:00-05:00`` and ``2026-04-01T23:30:00.000-05:00`` both
    give ``2026-04-02 04:30:00``. Casting to ``timestamp_ntz`` keeps the wall
    clock and drops the offset, which is then subtracted explicitly, so the
    result does not depend on the session time zone.
    """
    return F.timestamp_add("MINUTE", -offset_minutes(text), _col(text).cast("timestamp_ntz"))


def offset_minutes(text: Column | str) -> Column:
    """The UTC offset written at the end of a time, in minutes: ``-04:00`` is -240.

    It is read by position (a trailing ``+hh:mm`` or ``-hh:mm``), which avoids a
    regular expression per row; text without such a suffix is taken as UTC.
    """
    s = _col(text)
    sign = F.substring(s, -6, 1)
    has_offset = sign.isin("+", "-") & (F.substring(s, -3, 1) == ":")
    minutes = F.substring(s, -5, 2).cast("int") * 60 + F.substring(s, -2, 2).cast("int")
    return F.when(has_offset, F.when(sign == "-", -minutes).otherwise(minutes)).otherwise(F.lit(0))


def blank_to_null(text: Column | str) -> Column:
    """Strip leading and trailing Unicode space separators; empty becomes NULL."""
    return F.nullif(F.regexp_replace(_col(text), _EDGE_SPACES, ""), F.lit(""))


def clean_payment_method(text: Column | str) -> Column:
    """The staging rule for payment methods: edge spaces removed, tabs and
    case kept, blank values NULL."""
    return blank_to_null(text)


def sales_date(ts: Column | str) -> Column:
    """The UTC calendar day of a zone-less UTC timestamp."""
    return _col(ts).cast("date")


def minus_interval(ts: Column | str, *, days: int = 0, hours: int = 0, minutes: int = 0) -> Column:
    """Subtract an exact duration (30 days is 720 hours on zone-less time)."""
    return _col(ts) - F.make_dt_interval(F.lit(days), F.lit(hours), F.lit(minutes))


def time_bucket(ts: Column | str, width: str = "15 minutes") -> Column:
    """Floor a timestamp to the start of its tumbling window."""
    return F.window(_col(ts), width).start


def round_money(x: Column | str, precision: int = 12) -> Column:
    """Round to cents and narrow to ``decimal(precision,2)``."""
    return F.round(_col(x), 2).cast(f"decimal({precision},2)")


def zero_if_null(x: Column | str) -> Column:
    """An empty total counts as 0.00."""
    return F.coalesce(_col(x), F.lit(0).cast("decimal(12,2)"))


def format_seconds(ts: Column | str) -> Column:
    """Zone-less timestamp as ``yyyy-MM-dd HH:mm:ss`` text; fractions are dropped.

    The text comes from the value itself: ``date_format`` would pass through the
    session's time zone and move times that its clock changes skip.
    """
    return F.substring(_col(ts).cast("timestamp_ntz").cast("string"), 1, 19)


def format_money(x: Column | str) -> Column:
    """Money as text with exactly two decimals and no thousands separators."""
    return round_money(x, 38).cast("string")


def sorted_item_set(items: Column | str) -> Column:
    """Distinct items sorted by code point (Spark compares strings as UTF-8
    bytes, which orders them by code point)."""
    return F.array_sort(F.array_distinct(_col(items)))


def item_pairs(items: Column | str) -> Column:
    """Every unordered pair of different items, as ``array<struct<item_a, item_b>>``.

    The input is first made a sorted distinct set, so ``item_a < item_b``.
    NULL, empty and one-item inputs give an empty array. Built from native
    higher-order functions, so no Python worker is involved.
    """
    s = sorted_item_set(F.coalesce(_col(items), F.array().cast("array<string>")))
    n = F.size(s)
    return F.flatten(
        F.transform(
            s,
            lambda x, i: F.transform(
                F.slice(s, i + 2, F.greatest(n - i - 1, F.lit(0))),
                lambda y: F.struct(x.alias("item_a"), y.alias("item_b")),
            ),
        )
    )
