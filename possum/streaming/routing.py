"""The stream's rules as DataFrame functions.

Files are processed in ascending name order. For file i::

    high(i)      = latest event_ts over files 1..i (file i included)
    watermark(i) = high(i) - lateness          (one value for all stores)
    a row of file i is late  <=>  event_ts < watermark(i)

``arrival_ts`` plays no part, the first file can hold late rows, and one
far-future event makes later normal events late. This is not Spark's
``withWatermark`` (which lags a batch behind and has no late-row output), so
it is computed explicitly: the latest event per file is one small row per
file, a running maximum over those rows in name order (a two-level prefix
scan over name ranges) gives each file's watermark, and a join sends it back
to the rows. The same functions run on a
whole table (batch form) and on each micro-batch of the streaming job, where
``prior_high`` carries the state of earlier batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from possum.functions import format_money, format_seconds, minus_interval, zero_if_null
from possum.session import checkpointed
from possum.schemas import EVENT_COLUMNS

LATENESS_MINUTES = 30
WINDOW_WIDTH = "15 minutes"
LATE_REASON = "event_ts older than current watermark"

# Tie-break order for "the first row of an event": file, then arrival, then
# the remaining columns in table order.
FIRST_ROW_ORDER = ["source_file", "arrival_ts", "source_pos", "location_id", "master_item_id",
                   "quantity", "amount_usd", "event_ts"]


def _running_max(tagged: DataFrame) -> DataFrame:
    """Running maximum of ``batch_max_event_ts`` in name order over a table of
    files tagged with ``_part``, a name range (every name in range i sorts
    before every name in range i + 1).

    A two-level prefix scan: each range takes its own running maximum on its
    own task, and a table with one row per range carries the maximum of all
    earlier ranges to it. ``tagged`` must be materialized, so that both uses
    below see the same ranges.
    """
    part_max = tagged.groupBy("_part").agg(F.max("batch_max_event_ts").alias("_part_max"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = part_max.select("_part", F.max("_part_max").over(earlier).alias("_before"))
    within = Window.partitionBy("_part").orderBy("file_name").rowsBetween(Window.unboundedPreceding,
                                                                          Window.currentRow)
    return tagged.withColumn("_run", F.max("batch_max_event_ts").over(within)).join(
        F.broadcast(before), "_part", "inner"
    ).select("file_name", "batch_max_event_ts", F.greatest("_run", "_before").alias("max_event_ts"))


def file_watermarks(events: DataFrame, lateness_minutes: int = LATENESS_MINUTES,
                    prior_high: Column | None = None,
                    materialize: Callable[[DataFrame], DataFrame] | None = None,
                    partitions: int | None = None) -> DataFrame:
    """Per file in name order: its latest event, the running high and the watermark.

    The per-file maxima (one row per file) are range-partitioned by file name
    into ``partitions`` ranges (default: the default parallelism), tagged with
    their range and written once by ``materialize`` (default: a reliable
    checkpoint), so no task has to hold every file and the ranges stay fixed
    for both halves of the prefix scan. ``prior_high`` (the high of earlier
    batches) keeps the watermark from moving back.
    """
    per_file = events.groupBy(F.col("source_file").alias("file_name")).agg(
        F.max("event_ts").alias("batch_max_event_ts")
    )
    parts = partitions or events.sparkSession.sparkContext.defaultParallelism
    tagged = per_file.repartitionByRange(parts, "file_name").withColumn("_part", F.spark_partition_id())
    marks = _running_max((materialize or checkpointed)(tagged))
    high = F.col("max_event_ts")
    if prior_high is not None:
        high = F.greatest(high, prior_high)
    return marks.select("file_name", "batch_max_event_ts", high.alias("max_event_ts")).withColumn(
        "watermark_ts", minus_interval("max_event_ts", minutes=lateness_minutes)
    )


def route_events(events: DataFrame, marks: DataFrame) -> DataFrame:
    """Every row with its file's ``watermark_ts`` and ``routed`` ('accepted' or 'late').

    One row per input row, repeats included. ``marks`` has one row per file.
    Read from storage, its size is known, so that Spark sends it to the events
    instead of shuffling them by file.
    """
    wm = marks.select(F.col("file_name").alias("source_file"), "watermark_ts")
    return events.join(wm, "source_file", "inner").select(
        *EVENT_COLUMNS, "watermark_ts",
        F.when(F.col("event_ts") < F.col("watermark_ts"), F.lit("late")).otherwise(F.lit("accepted")).alias("routed"),
    )


def first_per_event(rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The first row of each ``event_id`` by file, arrival, then the other columns.

    A minimum over a struct is an ordinary aggregate with map-side partial
    results, so an id repeated very often costs one small buffer per task
    rather than a sort of all its copies.
    """
    first = F.min(F.struct(*FIRST_ROW_ORDER, *extra)).alias("first")
    return rows.groupBy("event_id").agg(first).select("event_id", "first.*")


def first_by_route(routed: DataFrame) -> DataFrame:
    """The first accepted and the first late row of each event, with its file's watermark."""
    first = F.min(F.struct(*FIRST_ROW_ORDER, "watermark_ts")).alias("first")
    return routed.groupBy("event_id", "routed").agg(first).select("event_id", "first.*", "routed")


def accepted_events(routed: DataFrame) -> DataFrame:
    """The accepted sink: first accepted row per event; later copies ignored."""
    return first_per_event(routed.where(F.col("routed") == "accepted")).select(*EVENT_COLUMNS)


def late_events(routed: DataFrame) -> DataFrame:
    """The late sink: first late row per event, with its file's watermark."""
    return first_per_event(routed.where(F.col("routed") == "late"), ("watermark_ts",)).select(
        *EVENT_COLUMNS, "watermark_ts", F.lit(LATE_REASON).alias("reason")
    )


def file_ledger(routed: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Per file: accepted and late row counts before de-duplication."""
    at = processed_at if processed_at is not None else F.localtimestamp()
    return routed.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count_if(F.col("routed") == "accepted").cast("int").alias("accepted_events"),
        F.count_if(F.col("routed") == "late").cast("int").alias("late_events"),
    ).select("file_name", at.cast("timestamp_ntz").alias("processed_at"), "accepted_events", "late_events")


def sales_by_window(accepted: DataFrame, width: str = WINDOW_WIDTH) -> DataFrame:
    """Accepted sales per store in tumbling event-time windows ``[start, start + width)``.

    Empty windows have no row; open windows are included.
    """
    return accepted.groupBy(F.window("event_ts", width).start.alias("window_start"), "location_id").agg(
        F.count(F.lit(1)).cast("int").alias("event_count"),
        F.sum("amount_usd").cast("decimal(12,2)").alias("gross_sales_usd"),
    )


def window_totals(added: DataFrame) -> DataFrame:
    """Window sales from what successive batches added to each window."""
    return added.groupBy("window_start", "location_id").agg(
        F.sum("event_count").cast("int").alias("event_count"),
        F.sum("gross_sales_usd").cast("decimal(12,2)").alias("gross_sales_usd"),
    )


def restated_windows(accepted: DataFrame, late: DataFrame) -> DataFrame:
    """Window sales as streamed, what late events add, and both together.

    A late event that was also accepted counts once, as accepted.
    """
    missed = late.join(accepted.select("event_id"), "event_id", "left_anti")
    streamed, backfilled = ~F.col("_late"), F.col("_late")
    rows = accepted.select("event_ts", "location_id", "amount_usd", F.lit(False).alias("_late")).unionByName(
        missed.select("event_ts", "location_id", "amount_usd", F.lit(True).alias("_late"))
    )
    count = lambda own: F.count_if(own).cast("bigint")
    sales = lambda own: F.coalesce(F.sum(F.when(own, F.col("amount_usd"))), F.lit(0)).cast("decimal(12,2)")
    return rows.groupBy(F.window("event_ts", WINDOW_WIDTH).start.alias("window_start"), "location_id").agg(
        count(streamed).alias("streamed_events"), sales(streamed).alias("streamed_sales_usd"),
        count(backfilled).alias("backfilled_events"), sales(backfilled).alias("backfilled_sales_usd"),
        F.count(F.lit(1)).alias("restated_events"), F.sum("amount_usd").cast("decimal(12,2)").alias("restated_sales_usd"),
    )


def stream_state(high: DataFrame, lateness_minutes: int = LATENESS_MINUTES) -> DataFrame:
    """Key/value rows of the latest event time and current watermark.

    ``high`` is any DataFrame with a ``max_event_ts`` column (events or
    watermark rows); its maximum is the state after the last file.
    """
    top = high.agg(F.max("max_event_ts").alias("m"))
    return top.select(F.inline(F.array(
        F.struct(F.lit("max_event_ts").alias("state_key"), format_seconds("m").alias("state_value")),
        F.struct(F.lit("current_watermark_ts").alias("state_key"),
                 format_seconds(minus_interval("m", minutes=lateness_minutes)).alias("state_value")),
    )))


def stream_summary(marks: DataFrame, accepted: DataFrame, late: DataFrame, windows: DataFrame,
                   lateness_minutes: int = LATENESS_MINUTES) -> DataFrame:
    """One row: files, events after de-duplication, window rows, gross sales and watermark."""
    return accepted.agg(
        F.count(F.lit(1)).alias("accepted_events"),
        format_money(zero_if_null(F.sum("amount_usd"))).alias("gross_sales_usd"),
    ).select(
        marks.agg(F.count(F.lit(1))).scalar().cast("bigint").alias("processed_files"),
        "accepted_events",
        late.agg(F.count(F.lit(1))).scalar().cast("bigint").alias("late_events"),
        windows.agg(F.count(F.lit(1))).scalar().cast("bigint").alias("aggregate_rows"),
        "gross_sales_usd",
        format_seconds(marks.agg(F.max("max_event_ts")).scalar()).alias("max_event_ts"),
        format_seconds(minus_interval(marks.agg(F.max("max_event_ts")).scalar(), minutes=lateness_minutes))
        .alias("current_watermark_ts"),
    )


def late_events_export(late: DataFrame) -> DataFrame:
    """Late events as text rows for review; timestamps to whole seconds."""
    return late.select(
        "event_id", format_seconds("event_ts").alias("event_ts"), format_seconds("arrival_ts").alias("arrival_ts"),
        "source_file", format_seconds("watermark_ts").alias("watermark_ts"), "reason",
    )


def window_sales_export(windows: DataFrame) -> DataFrame:
    """Window sales as text rows: whole-second start, two-decimal money."""
    return windows.select(
        format_seconds("window_start").alias("window_start"), "location_id", "event_count",
        format_money("gross_sales_usd").alias("gross_sales_usd"),
    )


def events_in_both_sinks(accepted: DataFrame, late: DataFrame) -> DataFrame:
    """Event ids present in both sinks, with the file behind each copy."""
    return accepted.select("event_id", F.col("source_file").alias("accepted_file")).join(
        late.select("event_id", F.col("source_file").alias("late_file")), "event_id", "inner"
    )


def repeated_event_ids(events: DataFrame) -> DataFrame:
    """Ids received on more than one row, with row, file and amount counts."""
    return events.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("source_file").alias("file_count"),
        F.countDistinct("amount_usd").alias("distinct_amounts"),
    ).where(F.col("row_count") > 1)


def event_file_row_counts(events: DataFrame) -> DataFrame:
    """Rows received per file with first and last arrival."""
    return events.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("arrival_ts").alias("first_arrival_ts"),
        F.max("arrival_ts").alias("last_arrival_ts"),
    )


def compare_windows(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Whole-row differences with multiplicity: 'missing' and 'unexpected' rows."""
    cols = ["window_start", "location_id", "event_count", "gross_sales_usd"]
    a = actual.select(*cols)
    e = expected.select(
        F.col("window_start").cast("timestamp_ntz"), F.col("location_id").cast("bigint"),
        F.col("event_count").cast("int"), F.col("gross_sales_usd").cast("decimal(12,2)"),
    )
    return e.exceptAll(a).select(F.lit("missing").alias("side"), *cols).unionByName(
        a.exceptAll(e).select(F.lit("unexpected").alias("side"), *cols)
    )


MARKS_CTE = """
per_file AS (SELECT source_file AS file_name, MAX(event_ts) AS batch_max_event_ts FROM pos_events GROUP BY 1),
marks AS (
  SELECT file_name, batch_max_event_ts, max_event_ts, max_event_ts - INTERVAL 30 MINUTE AS watermark_ts
  FROM (SELECT *, MAX(batch_max_event_ts) OVER (ORDER BY file_name ROWS UNBOUNDED PRECEDING) AS max_event_ts
        FROM per_file)
),
routed AS (
  SELECT e.*, m.watermark_ts, CASE WHEN e.event_ts < m.watermark_ts THEN 'late' ELSE 'accepted' END AS routed
  FROM pos_events e JOIN marks m ON e.source_file = m.file_name
),
accepted AS (
  SELECT event_id, source_pos, location_id, master_item_id, quantity, amount_usd, event_ts, arrival_ts, source_file
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY source_file, arrival_ts, source_pos,
               location_id, master_item_id, quantity, amount_usd, event_ts) AS rn
        FROM routed WHERE routed = 'accepted') WHERE rn = 1
),
late AS (
  SELECT event_id, source_pos, location_id, master_item_id, quantity, amount_usd, event_ts, arrival_ts, source_file,
         watermark_ts, 'event_ts older than current watermark' AS reason
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY source_file, arrival_ts, source_pos,
               location_id, master_item_id, quantity, amount_usd, event_ts, watermark_ts) AS rn
        FROM routed WHERE routed = 'late') WHERE rn = 1
),
windows AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, event_ts) AS window_start, location_id,
         CAST(COUNT(*) AS INTEGER) AS event_count, CAST(SUM(amount_usd) AS DECIMAL(12,2)) AS gross_sales_usd
  FROM accepted GROUP BY 1, 2
)"""

_W = "WITH " + MARKS_CTE + "\n"
FILE_WATERMARKS_SQL = _W + "SELECT * FROM marks"
ROUTED_EVENTS_SQL = _W + "SELECT * FROM routed"
SALES_EVENT_STREAM_SQL = _W + "SELECT * FROM accepted"
LATE_SALES_EVENTS_SQL = _W + "SELECT * FROM late"
SALES_15MIN_BY_LOCATION_SQL = _W + "SELECT * FROM windows"
STREAM_STATE_SQL = _W + """
SELECT 'max_event_ts' AS state_key, strftime(MAX(max_event_ts), '%Y-%m-%d %H:%M:%S') AS state_value FROM marks
UNION ALL
SELECT 'current_watermark_ts', strftime(MAX(max_event_ts) - INTERVAL 30 MINUTE, '%Y-%m-%d %H:%M:%S') FROM marks
"""
STREAM_SUMMARY_SQL = _W + """
SELECT (SELECT COUNT(*) FROM marks) AS processed_files,
       (SELECT COUNT(*) FROM accepted) AS accepted_events,
       (SELECT COUNT(*) FROM late) AS late_events,
       (SELECT COUNT(*) FROM windows) AS aggregate_rows,
       (SELECT CAST(CAST(COALESCE(SUM(amount_usd), 0) AS DECIMAL(18,2)) AS VARCHAR) FROM accepted) AS gross_sales_usd,
       (SELECT strftime(MAX(max_event_ts), '%Y-%m-%d %H:%M:%S') FROM marks) AS max_event_ts,
       (SELECT strftime(MAX(max_event_ts) - INTERVAL 30 MINUTE, '%Y-%m-%d %H:%M:%S') FROM marks) AS current_watermark_ts
"""
LATE_EVENTS_EXPORT_SQL = _W + """
SELECT event_id, strftime(event_ts, '%Y-%m-%d %H:%M:%S') AS event_ts, strftime(arrival_ts, '%Y-%m-%d %H:%M:%S') AS arrival_ts,
       source_file, strftime(watermark_ts, '%Y-%m-%d %H:%M:%S') AS watermark_ts, reason
FROM late
"""
WINDOW_SALES_EXPORT_SQL = _W + """
SELECT strftime(window_start, '%Y-%m-%d %H:%M:%S') AS window_start, location_id, event_count,
       CAST(gross_sales_usd AS VARCHAR) AS gross_sales_usd
FROM windows
"""
EVENTS_ACCEPTED_AND_LATE_SQL = _W + """
SELECT a.event_id, a.source_file AS accepted_file, l.source_file AS late_file
FROM accepted a JOIN late l ON a.event_id = l.event_id
"""
REPEATED_EVENT_IDS_SQL = """
SELECT event_id, COUNT(*) AS row_count, COUNT(DISTINCT source_file) AS file_count,
       COUNT(DISTINCT amount_usd) AS distinct_amounts
FROM pos_events GROUP BY 1 HAVING COUNT(*) > 1
"""
EVENT_FILE_ROW_COUNTS_SQL = """
SELECT source_file AS file_name, COUNT(*) AS rows, MIN(arrival_ts) AS first_arrival_ts, MAX(arrival_ts) AS last_arrival_ts
FROM pos_events GROUP BY 1
"""


def arrival_delay_profile(routed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per store: rows received, rows routed late, and arrival delay quantiles.

    The delay is ``arrival_ts - event_ts`` in seconds (negative when a
    terminal clock runs ahead). Quantiles are approximate (bounded memory per
    store at any volume, relative rank error about ``1/accuracy``); the counts
    are exact. This is the evidence for choosing the lateness allowance.
    """
    delay = F.timestamp_diff("SECOND", F.col("event_ts"), F.col("arrival_ts"))
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return routed.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("routed") == "late").alias("late_rows"),
        q.alias("q"),
        F.max(delay).alias("max_delay_seconds"),
    ).select(
        "location_id", "rows", "late_rows",
        (F.col("late_rows") / F.col("rows")).alias("late_share"),
        F.col("q")[0].alias("p50_delay_seconds"), F.col("q")[1].alias("p90_delay_seconds"),
        F.col("q")[2].alias("p99_delay_seconds"), "max_delay_seconds",
    )


RESTATE_LATE_WINDOW_SALES_SQL = f"""
WITH acc AS ({SALES_EVENT_STREAM_SQL}), late AS ({LATE_SALES_EVENTS_SQL}),
both_kinds AS (
  SELECT event_ts, location_id, amount_usd, 0 AS late FROM acc
  UNION ALL SELECT event_ts, location_id, amount_usd, 1 FROM late WHERE event_id NOT IN (SELECT event_id FROM acc)
)
SELECT time_bucket(INTERVAL 15 MINUTE, event_ts) AS window_start, location_id,
       COUNT(*) FILTER (late = 0) AS streamed_events,
       CAST(COALESCE(SUM(amount_usd) FILTER (late = 0), 0) AS DECIMAL(12,2)) AS streamed_sales_usd,
       COUNT(*) FILTER (late = 1) AS backfilled_events,
       CAST(COALESCE(SUM(amount_usd) FILTER (late = 1), 0) AS DECIMAL(12,2)) AS backfilled_sales_usd,
       COUNT(*) AS restated_events, CAST(SUM(amount_usd) AS DECIMAL(12,2)) AS restated_sales_usd
FROM both_kinds GROUP BY 1, 2
"""
