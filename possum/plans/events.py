"""Stream results computed over the whole event table in one batch job.

Each function reads ``pos_events`` (one row per received record, with the
file that delivered it) and applies the stream's rules to all files at once;
the result equals processing the files one by one in name order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from possum.session import run_dir, stored
from possum.sources import fs
from possum.sources.tables import read_table, table_path
from possum.streaming.corrections import CorrectionStream
from possum.streaming.job import EventStream
from possum.streaming import routing


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pos_events")


def _routed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    events = _events(spark, data_dir)
    marks = stored(routing.file_watermarks(events), "watermarks")
    return marks, routing.route_events(events, marks)


def file_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event file: latest event, running high and watermark."""
    return routing.file_watermarks(_events(spark, data_dir))


def routed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every received row with its file's watermark and its route."""
    return _routed(spark, data_dir)[1]


def accepted_sales_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accepted sink: first accepted row per event id."""
    return routing.accepted_events(_routed(spark, data_dir)[1])


def late_sales_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The late sink: first late row per event id, with watermark and reason."""
    return routing.late_events(_routed(spark, data_dir)[1])


def processed_files_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: accepted and late rows before de-duplication."""
    return routing.file_ledger(_routed(spark, data_dir)[1])


def sales_15min_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted sales per store in 15-minute windows."""
    return routing.sales_by_window(accepted_sales_events(spark, data_dir))


def restate_late_window_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the window sales with late events added, as a table of their own, and return it."""
    routed = _routed(spark, data_dir)[1]
    return stored(routing.restated_windows(routing.accepted_events(routed), routing.late_events(routed)), "restated_windows")


def stream_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest event time and current watermark after the last file."""
    return routing.stream_state(routing.file_watermarks(_events(spark, data_dir)))


def stream_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the whole stream."""
    marks, routed = _routed(spark, data_dir)
    accepted = routing.accepted_events(routed)
    return routing.stream_summary(
        marks, accepted, routing.late_events(routed), routing.sales_by_window(accepted)
    )


def late_events_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late events as text rows."""
    return routing.late_events_export(late_sales_events(spark, data_dir))


def window_sales_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window sales as text rows."""
    return routing.window_sales_export(sales_15min_by_location(spark, data_dir))


def events_accepted_and_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids present in both sinks."""
    routed = _routed(spark, data_dir)[1]
    return routing.events_in_both_sinks(routing.accepted_events(routed), routing.late_events(routed))


def repeated_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids received more than once."""
    return routing.repeated_event_ids(_events(spark, data_dir))


def event_file_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and arrival span per received file."""
    return routing.event_file_row_counts(_events(spark, data_dir))


def event_stream(spark: SparkSession, data_dir: str, kind: type[EventStream] = EventStream) -> EventStream:
    """The stream over the event table: a folder of Parquet files is streamed
    file by file; a single Parquet file is picked out of its folder by name."""
    path = table_path(data_dir, "pos_events")
    if fs.is_dir(spark, path):
        return kind(spark, path, run_dir(spark, "event_stream"), glob="*.parquet")
    return kind(spark, data_dir, run_dir(spark, "event_stream"), glob="pos_events.parquet")


def sales_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Structured Streaming job over the event table; return its accepted sink."""
    return event_stream(spark, data_dir).run().accepted()


def book_event_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the correction stream over the event table; return the adjustments it booked."""
    return event_stream(spark, data_dir, CorrectionStream).run().corrections()


def stream_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream, then discard its state and reprocess every file; return the replay's summary."""
    return event_stream(spark, data_dir).run().replay().summary()


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: late share and arrival delay quantiles of the received events."""
    return routing.arrival_delay_profile(_routed(spark, data_dir)[1])
