"""The micro-batch event stream as two Structured Streaming queries.

Source: event files in a folder (Parquet files that carry ``source_file``,
or CSV files whose name becomes ``source_file``).

The first query routes. Each of its micro-batches applies the rules of
``routing`` with the high-water mark of earlier batches, skips files already
in the ledger by name, keeps the first accepted and the first late row per
event id of the batch, and appends one ledger row per file last. With
``max_files_per_trigger``, files are taken in name order, that many at a time,
whatever their modification times.

The second query publishes. Its state store remembers the first row of every
event id and route, so a batch meets only its own ids there and never reads
earlier output. New first rows go to the event sink, and what they add to the
15-minute windows to the window sink; window totals are the sums of those
additions.

Every output of a batch has a folder of its own, written with overwrite, so a
batch that Spark retries after a failure replaces its own output; readers only
see finished batches. A replay starts a new generation folder; earlier
generations are left untouched for the owner to expire.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType, TimestampNTZType

from possum.schemas import EVENT_COLUMNS, POS_EVENTS
from possum.session import new_run_id
from possum.sources import fs
from possum.streaming import routing

#: The file source ignores files older than this against the newest one; event files may be of any age.
MAX_FILE_AGE = "36500d"
FIRST_ROWS = StructType([*POS_EVENTS.fields]).add("watermark_ts", TimestampNTZType()).add("routed", "string").add("batch_id", "long")


class EventStream:
    """One generation of the stream's state and sinks below ``root``."""

    def __init__(self, spark: SparkSession, source_dir: str, root: str, *, file_format: str = "parquet",
                 glob: str | None = None, lateness_minutes: int = routing.LATENESS_MINUTES,
                 generation: str | None = None, max_files_per_trigger: int | None = None):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.root = root.rstrip("/")
        self.file_format = file_format
        self.glob = glob
        self.lateness = lateness_minutes
        if max_files_per_trigger and file_format != "csv":
            raise ValueError("a limit of files needs event files of their own names (CSV)")
        self.max_files_per_trigger = max_files_per_trigger
        self.generation = generation or self._latest_generation() or new_run_id()

    # -- layout -------------------------------------------------------------
    def _latest_generation(self) -> str | None:
        gens = [n[len("gen="):] for n in fs.list_names(self.spark, self.root) if n.startswith("gen=")]
        return max(gens) if gens else None

    @property
    def base(self) -> str:
        return f"{self.root}/gen={self.generation}"

    def _sink(self, name: str) -> str:
        return f"{self.base}/{name}"

    # -- reading the sinks ----------------------------------------------------
    def _finished(self, name: str, before: int | None = None) -> list[int]:
        """Batches of an output that were written to the end; one in progress does not count."""
        done = fs.glob(self.spark, f"{self._sink(name)}/batch_id=*/_SUCCESS")
        ids = sorted(int(path.split("/")[-2].split("=", 1)[1]) for path in done)
        return [i for i in ids if before is None or i < before]

    def _read_sink(self, name: str, before: int | None = None, finished_by: str | None = None) -> DataFrame | None:
        """The finished batches of an output; ``finished_by`` names the output that its batches write last."""
        ids = self._finished(finished_by or name, before)
        if not ids:
            return None
        paths = [f"{self._sink(name)}/batch_id={i}" for i in ids]
        return self.spark.read.option("basePath", self._sink(name)).parquet(*paths)

    def _events(self, route: str) -> DataFrame:
        df = self._read_sink("events", finished_by="published")
        if df is None:
            df = self._empty(FIRST_ROWS)
        return df.where(F.col("routed") == route)

    def _empty(self, schema: str | StructType) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    def ledger(self) -> DataFrame:
        df = self._read_sink("ledger")
        if df is None:
            return self._empty("file_name string, processed_at timestamp_ntz, accepted_events int, late_events int")
        return df.select("file_name", "processed_at", "accepted_events", "late_events")

    def accepted(self) -> DataFrame:
        return self._events("accepted").select(*EVENT_COLUMNS)

    def late(self) -> DataFrame:
        return self._events("late").select(*EVENT_COLUMNS, "watermark_ts", F.lit(routing.LATE_REASON).alias("reason"))

    def watermarks(self) -> DataFrame:
        df = self._read_sink("ledger")
        if df is None:
            return self._empty("file_name string, batch_max_event_ts timestamp_ntz, "
                               "max_event_ts timestamp_ntz, watermark_ts timestamp_ntz")
        return df.select("file_name", "batch_max_event_ts", "max_event_ts", "watermark_ts")

    def windows(self) -> DataFrame:
        """Window totals: the sums of what each batch added. No event is read."""
        added = self._read_sink("windows", finished_by="published")
        return routing.sales_by_window(self.accepted()) if added is None else routing.window_totals(added)

    def state(self) -> DataFrame:
        return routing.stream_state(self.watermarks(), self.lateness)

    def summary(self) -> DataFrame:
        return routing.stream_summary(self.watermarks(), self.accepted(), self.late(), self.windows(), self.lateness)

    # -- processing -----------------------------------------------------------
    def _source(self, glob: str | None) -> DataFrame:
        reader = self.spark.readStream.option("maxFileAge", MAX_FILE_AGE)
        if glob:
            reader = reader.option("pathGlobFilter", glob)
        if self.file_format == "csv":
            no_file = ",".join(f"{f.name} {f.dataType.simpleString()}" for f in POS_EVENTS.fields
                               if f.name != "source_file")
            df = reader.schema(no_file).option("header", True).option("escape", '"').option("mode", "FAILFAST").csv(self.source_dir)
            return df.select(*[c for c in EVENT_COLUMNS if c != "source_file"],
                             _file_name().alias("source_file"))
        df = reader.schema(POS_EVENTS).format(self.file_format).load(self.source_dir)
        return df.select(*EVENT_COLUMNS)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Route one micro-batch; write its first rows per event and route, then its ledger rows."""
        done = self._read_sink("ledger", before=batch_id)
        rows = batch
        prior_high = None
        if done is not None:
            # The ledger grows with the number of files, so no broadcast hint:
            # adaptive execution broadcasts it at run time while it is small.
            seen = done.select(F.col("file_name").alias("source_file")).distinct()
            rows = rows.join(seen, "source_file", "left_anti")
            prior_high = done.agg(F.max("max_event_ts")).scalar()
        rows = rows.persist()
        try:
            def materialize(table: DataFrame, name: str = "file_ranges") -> DataFrame:
                path = f"{self.base}/work/{name}/batch_id={batch_id}"
                table.write.mode("overwrite").parquet(path)
                return self.spark.read.parquet(path)

            marks = routing.file_watermarks(rows, self.lateness, prior_high, materialize=materialize)
            marks = materialize(marks, "watermarks")
            routed = routing.route_events(rows, marks)
            routing.first_by_route(routed).write.mode("overwrite").parquet(f"{self._sink('firsts')}/batch_id={batch_id}")
            ledger = routing.file_ledger(routed).join(marks, "file_name", "inner").select(
                "file_name", "processed_at", "accepted_events", "late_events",
                "batch_max_event_ts", "max_event_ts", "watermark_ts",
            )
            ledger.write.mode("overwrite").parquet(f"{self._sink('ledger')}/batch_id={batch_id}")
        finally:
            rows.unpersist()

    def publish_batch(self, firsts: DataFrame, batch_id: int) -> None:
        """Write the events that no earlier batch published, and what they add to the windows.

        ``firsts`` holds the first row of every event and route that came up in
        this batch. It is new if its routing batch came after all published ones.
        """
        published = self._read_sink("published", before=batch_id)
        last = -1 if published is None else published.agg(F.max("last_routed")).first()[0]
        events, windows = (f"{self._sink(name)}/batch_id={batch_id}" for name in ("events", "windows"))
        firsts.select("event_id", "routed", "first.*").where(F.col("routed_in") > last) \
            .write.mode("overwrite").parquet(events)
        new = self.spark.read.parquet(events)
        routing.sales_by_window(new.where(F.col("routed") == "accepted")).write.mode("overwrite").parquet(windows)
        new.agg(F.coalesce(F.max("routed_in"), F.lit(last)).cast("bigint").alias("last_routed")) \
            .write.mode("overwrite").parquet(f"{self._sink('published')}/batch_id={batch_id}")

    def _route(self, glob: str | None) -> None:
        self._finish(self._source(glob).writeStream.foreachBatch(self.process_batch), "checkpoint")

    def _publish(self) -> None:
        """Follow the routed batches. Only call it when routing has ended: a routing batch under way may be rewritten."""
        routed = self.spark.readStream.schema(FIRST_ROWS).option("maxFileAge", MAX_FILE_AGE).parquet(self._sink("firsts"))
        first = F.min(F.struct(F.col("batch_id").alias("routed_in"), *routing.FIRST_ROW_ORDER, "watermark_ts"))
        firsts = routed.groupBy("event_id", "routed").agg(first.alias("first"))
        self._finish(firsts.writeStream.outputMode("update").foreachBatch(self.publish_batch), "publish_checkpoint")

    def _finish(self, writer: DataStreamWriter, checkpoint: str) -> None:
        writer.option("checkpointLocation", f"{self.base}/{checkpoint}").trigger(availableNow=True).start().awaitTermination()

    def run(self) -> "EventStream":
        """Process every file not yet processed, then stop. No event files at all is an error."""
        names = self._source_files()
        if not names:
            raise FileNotFoundError(f"no event files in {self.source_dir}" + (f" matching {self.glob}" if self.glob else ""))
        patterns = [n for n in names if re.search(r"[\\{}\[\]*?]", n)]
        if patterns:
            raise ValueError("Spark reads these file names as patterns; rename them: " + ", ".join(patterns))
        size = self.max_files_per_trigger
        if size:
            done = self._ledger_names()
            names = [n for n in names if n not in done]
            for i in range(0, len(names), size):
                self._route(_any_of(names[i:i + size]))
        else:
            self._route(self.glob)
        self._publish()
        if self.file_format == "csv":
            self._fail_on_empty_files()
        return self

    def _ledger_names(self) -> set[str]:
        return {r.file_name for r in self.ledger().select("file_name").distinct().collect()}

    def _source_files(self) -> list[str]:
        return [n for n in fs.list_names(self.spark, self.source_dir)
                if not n.startswith((".", "_")) and (not self.glob or _glob_match(n, self.glob))]

    def _fail_on_empty_files(self) -> None:
        empty = sorted(set(self._source_files()) - self._ledger_names())
        if empty:
            raise ValueError("event files without rows: " + ", ".join(empty))

    def replay(self) -> "EventStream":
        """Discard state and outputs by starting a new generation, and process every file again."""
        fresh = type(self)(self.spark, self.source_dir, self.root, file_format=self.file_format,
                           glob=self.glob, lateness_minutes=self.lateness, generation=new_run_id(),
                           max_files_per_trigger=self.max_files_per_trigger)
        return fresh.run()


def _glob_match(name: str, pattern: str) -> bool:
    import fnmatch

    return fnmatch.fnmatchcase(name, pattern)


def _file_name() -> Column:
    """Name of the file that a row came from. Spark gives it percent-encoded, with plus signs as they are."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def _any_of(names: list[str]) -> str:
    """A glob that matches just these file names."""
    return "{" + ",".join(name.replace(",", "\\,") for name in names) + "}"


def export_stream_outputs(stream: "EventStream", out_dir: str) -> dict[str, str]:
    """Write the stream's summary as one JSON object and its window and late
    exports as one ordered CSV each; returns their paths."""
    from possum.sources.exports import export_csv, export_json_summary

    out = out_dir.rstrip("/")
    return {
        "summary": export_json_summary(stream.summary(), f"{out}/stream_summary.json"),
        "windows": export_csv(routing.window_sales_export(stream.windows()), f"{out}/sales_15min_by_location.csv",
                              ["window_start", "location_id"]),
        "late": export_csv(routing.late_events_export(stream.late()), f"{out}/late_events.csv", ["event_id"]),
    }


def read_window_export(spark: SparkSession, path: str) -> DataFrame:
    """Parse a window export back into typed window rows."""
    text = spark.read.schema("window_start string, location_id bigint, event_count int, gross_sales_usd string") \
        .option("header", True).option("escape", '"').csv(path)
    return text.select(F.col("window_start").cast("timestamp_ntz").alias("window_start"), "location_id",
                       "event_count", F.col("gross_sales_usd").cast("decimal(12,2)").alias("gross_sales_usd"))
