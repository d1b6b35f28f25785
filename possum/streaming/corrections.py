"""Adjustments for sale events that were sent again with another amount.

The event sink keeps an event's first amount. This stream follows the same
files and books every later change of an amount as a row of its own, so that
an event's first amount and its adjustments sum up to its last amount.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from possum.schemas import EVENT_COLUMNS, POS_EVENTS
from possum.streaming.job import MAX_FILE_AGE, EventStream
from possum.streaming.routing import FIRST_ROW_ORDER

COPIES = StructType([*POS_EVENTS.fields]).add("batch_id", "long")
CORRECTIONS = ("event_id string, correction_no int, source_file string, location_id bigint, event_ts timestamp_ntz, "
               "previous_amount_usd decimal(12,2), amount_usd decimal(12,2), adjustment_usd decimal(12,2)")


def amount_changes(events: DataFrame) -> DataFrame:
    """Each event's first copy and those whose amount differs from that of the copy before."""
    before = F.lag(F.struct("amount_usd")).over(Window.partitionBy("event_id").orderBy(*FIRST_ROW_ORDER))
    changed = before.isNull() | ~before["amount_usd"].eqNullSafe(F.col("amount_usd"))
    return events.withColumn("_changed", changed).where("_changed").select(*EVENT_COLUMNS)


def corrections(copies: DataFrame) -> DataFrame:
    """One row per change of an amount, with ``routed_in``, the batch that brought it.

    ``copies`` has one row per event: its ``copies`` as structs that sort in the order in which they came.
    """
    in_order = copies.select("event_id", F.array_sort("copies").alias("copies"))
    steps = F.transform("copies", lambda copy, i: F.struct(copy.alias("now"), F.get("copies", i - 1).alias("before")))
    changes = F.filter(steps, lambda s: s["before"].isNotNull() & ~s["now"]["amount_usd"].eqNullSafe(s["before"]["amount_usd"]))
    rows = in_order.select("event_id", F.posexplode(changes).alias("place", "change"))
    now, before = F.col("change.now"), F.col("change.before")
    return rows.select(
        "event_id", (F.col("place") + 1).alias("correction_no"), now["source_file"].alias("source_file"),
        now["location_id"].alias("location_id"), now["event_ts"].alias("event_ts"),
        before["amount_usd"].alias("previous_amount_usd"), now["amount_usd"].alias("amount_usd"),
        (now["amount_usd"] - before["amount_usd"]).cast("decimal(12,2)").alias("adjustment_usd"), now["routed_in"].alias("routed_in"),
    )


class CorrectionStream(EventStream):
    """The event stream's files, each read once; its sink is ``corrections``.

    The first query stores what changes amounts within a micro-batch. The
    second keeps these copies of every event in its state store and appends
    the corrections that the new ones give. A file that comes after others of
    later name counts as newer than they are, so booked rows never change.
    """

    def ledger(self) -> DataFrame:
        done = self._read_sink("ledger")
        return self._empty("file_name string") if done is None else done.select("file_name")

    def corrections(self) -> DataFrame:
        booked = self._read_sink("corrections", finished_by="published")
        return self._empty(CORRECTIONS) if booked is None else booked.drop("routed_in", "batch_id")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        done = self._read_sink("ledger", before=batch_id)
        rows = batch
        if done is not None:
            rows = rows.join(done.select(F.col("file_name").alias("source_file")), "source_file", "left_anti")
        rows = rows.persist()
        try:
            amount_changes(rows).write.mode("overwrite").parquet(f"{self._sink('copies')}/batch_id={batch_id}")
            rows.select(F.col("source_file").alias("file_name")).distinct() \
                .write.mode("overwrite").parquet(f"{self._sink('ledger')}/batch_id={batch_id}")
        finally:
            rows.unpersist()

    def publish_batch(self, copies: DataFrame, batch_id: int) -> None:
        """Append the corrections of copies that came after all published ones."""
        published = self._read_sink("published", before=batch_id)
        last = -1 if published is None else published.agg(F.max("last_routed")).first()[0]
        copies = copies.persist()
        try:
            corrections(copies).where(F.col("routed_in") > last) \
                .write.mode("overwrite").parquet(f"{self._sink('corrections')}/batch_id={batch_id}")
            newest = F.max(F.array_max("copies")["routed_in"])
            copies.agg(F.coalesce(newest, F.lit(last)).cast("bigint").alias("last_routed")) \
                .write.mode("overwrite").parquet(f"{self._sink('published')}/batch_id={batch_id}")
        finally:
            copies.unpersist()

    def _publish(self) -> None:
        stored = self.spark.readStream.schema(COPIES).option("maxFileAge", MAX_FILE_AGE).parquet(self._sink("copies"))
        copy = F.struct(F.col("batch_id").alias("routed_in"), *FIRST_ROW_ORDER)
        copies = stored.groupBy("event_id").agg(F.collect_list(copy).alias("copies"))
        self._finish(copies.writeStream.outputMode("update").foreachBatch(self.publish_batch), "publish_checkpoint")


BOOK_EVENT_CORRECTIONS_SQL = """
WITH copies AS (
  SELECT *, ROW_NUMBER() OVER w AS place, LAG(amount_usd) OVER w AS previous_amount_usd FROM pos_events
  WINDOW w AS (PARTITION BY event_id ORDER BY source_file, arrival_ts, source_pos, location_id, master_item_id, quantity, amount_usd, event_ts)
)
SELECT event_id, CAST(ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY place) AS INTEGER) AS correction_no, source_file,
       location_id, event_ts, previous_amount_usd, amount_usd, CAST(amount_usd - previous_amount_usd AS DECIMAL(12,2)) AS adjustment_usd
FROM copies WHERE place > 1 AND amount_usd IS DISTINCT FROM previous_amount_usd
"""
