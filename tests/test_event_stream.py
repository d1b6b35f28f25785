"""The Structured Streaming job on small CSV event files written here.

The events are made up for these tests. ``E04`` is late only because its own
file already holds a later event: the watermark of the file before would accept it.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from possum.streaming import routing
from possum.streaming.job import EventStream

HEADER = "event_id,source_pos,location_id,master_item_id,quantity,amount_usd,event_ts,arrival_ts"
FILES = {
    1: """\
E01,clover,1,soup,1,4.00,2026-05-02 08:00:00,2026-05-02 08:01:00
E02,clover,1,rice,2,6.00,2026-05-02 08:10:00,2026-05-02 08:11:00
E03,toast,2,soup,1,5.00,2026-05-02 08:20:00,2026-05-02 08:20:30
""",
    2: """\
E04,clover,1,soup,1,3.00,2026-05-02 08:16:00,2026-05-02 09:06:00
E05,toast,2,cake,1,7.50,2026-05-02 08:40:00,2026-05-02 09:06:10
E06,toast,2,tea,1,2.50,2026-05-02 09:05:00,2026-05-02 09:06:20
""",
    3: """\
E05,toast,2,cake,1,9.00,2026-05-02 08:40:00,2026-05-02 09:11:00
E07,clover,1,tea,1,1.00,2026-05-02 08:34:00,2026-05-02 09:11:10
E08,clover,1,fish,1,8.00,2026-05-02 08:35:00,2026-05-02 09:11:20
E09,clover,1,tea,1,1.25,2026-05-02 09:00:00,2026-05-02 09:11:30
""",
    4: """\
E10,square,3,fish,1,10.00,2026-05-02 09:20:00,2026-05-02 09:21:00
E04,clover,1,soup,1,3.00,2026-05-02 08:16:00,2026-05-02 09:21:10
""",
}


def write_files(folder: str, which: list[int]) -> None:
    for i in which:
        with open(os.path.join(folder, f"events_batch_{i:02d}.csv"), "w") as f:
            f.write(f"{HEADER}\n{FILES[i]}")


EXPECTED_WINDOWS = {
    ("08:00", 1): (2, "10.00"), ("08:15", 2): (1, "5.00"), ("08:30", 1): (1, "8.00"), ("08:30", 2): (1, "7.50"),
    ("09:00", 1): (1, "1.25"), ("09:00", 2): (1, "2.50"), ("09:15", 3): (1, "10.00"),
}


def _check_outputs(stream: EventStream) -> None:
    windows = {(f"{r.window_start:%H:%M}", r.location_id): (r.event_count, str(r.gross_sales_usd)) for r in stream.windows().collect()}
    assert windows == EXPECTED_WINDOWS
    late = sorted((r.event_id, r.watermark_ts, r.reason) for r in stream.late().collect())
    assert late == [(e, dt.datetime(2026, 5, 2, 8, 35), routing.LATE_REASON) for e in ("E04", "E07")]
    s = stream.summary().collect()[0].asDict()
    assert s == {"processed_files": 4, "accepted_events": 8, "late_events": 2, "aggregate_rows": 7,
                 "gross_sales_usd": "44.25", "max_event_ts": "2026-05-02 09:20:00",
                 "current_watermark_ts": "2026-05-02 08:50:00"}
    state = {r.state_key: r.state_value for r in stream.state().collect()}
    assert state == {"max_event_ts": "2026-05-02 09:20:00", "current_watermark_ts": "2026-05-02 08:50:00"}
    ledger = {r.file_name: (r.accepted_events, r.late_events) for r in stream.ledger().collect()}
    assert ledger == {"events_batch_01.csv": (3, 0), "events_batch_02.csv": (2, 1),
                      "events_batch_03.csv": (3, 1), "events_batch_04.csv": (1, 1)}


def _stream(spark, src, out, **kw):
    return EventStream(spark, src, out, file_format="csv", glob="events_batch_*.csv", **kw)


def test_one_run_matches_expected_windows_and_late_ids(spark, scratch):
    src, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.makedirs(src)
    write_files(src, [1, 2, 3, 4])
    _check_outputs(_stream(spark, src, out).run())


def test_restart_and_rerun_give_the_same_outputs(spark, scratch):
    src, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.makedirs(src)
    write_files(src, [1, 2])
    first = _stream(spark, src, out).run()
    write_files(src, [3, 4])
    resumed = _stream(spark, src, out).run()
    assert resumed.generation == first.generation
    _check_outputs(resumed)
    again = _stream(spark, src, out).run()
    assert again.ledger().count() == 4
    _check_outputs(again)
    _check_outputs(again.replay())


def test_name_order_decides_not_modification_time(spark, scratch):
    src, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.makedirs(src)
    write_files(src, [1, 2, 3, 4])
    for i, t in zip([1, 2, 3, 4], [4000, 3000, 2000, 1000]):
        path = os.path.join(src, f"events_batch_{i:02d}.csv")
        os.utime(path, (1_700_000_000 + t, 1_700_000_000 + t))
    _check_outputs(_stream(spark, src, out).run())


def test_file_without_rows_is_an_error(spark, scratch):
    src, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.makedirs(src)
    write_files(src, [1])
    with open(os.path.join(src, "events_batch_02.csv"), "w") as f:
        f.write(HEADER + "\n")
    with pytest.raises(ValueError, match="events_batch_02.csv"):
        _stream(spark, src, out).run()


def test_stream_equals_batch_form_on_table(spark, sf_small, scratch):
    from possum.plans import events

    stream = EventStream(spark, sf_small, os.path.join(scratch, "t"), glob="pos_events.parquet").run()
    batch_acc = events.accepted_sales_events(spark, sf_small)
    assert stream.accepted().exceptAll(batch_acc).count() == 0
    assert batch_acc.exceptAll(stream.accepted()).count() == 0
    batch_late = events.late_sales_events(spark, sf_small)
    assert stream.late().exceptAll(batch_late).count() == 0
    assert batch_late.exceptAll(stream.late()).count() == 0
    assert stream.summary().collect() == events.stream_summary(spark, sf_small).collect()


def test_edited_processed_file_changes_nothing(spark, scratch):
    src, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.makedirs(src)
    write_files(src, [1, 2, 3, 4])
    _stream(spark, src, out).run()
    with open(os.path.join(src, "events_batch_01.csv"), "a") as f:
        f.write("E99,clover,1,soup,1,99.00,2026-05-02 13:00:00,2026-05-02 13:01:00\n")
    os.utime(os.path.join(src, "events_batch_01.csv"), (2_000_000_000, 2_000_000_000))
    again = _stream(spark, src, out).run()
    _check_outputs(again)


def test_many_micro_batches_over_real_events_equal_batch_form(spark, sf_small, scratch):
    """The event table laid out as one CSV file per source file, processed a
    few files per micro-batch, so the high-water mark crosses many batches.
    Modification times are far apart and run against the names."""
    import pandas as pd

    from possum.plans import events as batch_events

    src = os.path.join(scratch, "landing")
    os.makedirs(src)
    table = pd.read_parquet(os.path.join(sf_small, "pos_events.parquet"))
    for i, (name, rows) in enumerate(sorted(table.groupby("source_file"), key=lambda kv: kv[0])):
        path = os.path.join(src, name)
        out = rows.drop(columns=["source_file"]).copy()
        for c in ("event_ts", "arrival_ts"):
            out[c] = out[c].dt.strftime("%Y-%m-%d %H:%M:%S")
        out.to_csv(path, index=False)
        os.utime(path, (1_700_000_000 - 86_400 * i, 1_700_000_000 - 86_400 * i))
    stream = EventStream(spark, src, os.path.join(scratch, "state"), file_format="csv",
                         glob="events_batch_*.csv", max_files_per_trigger=100).run()
    assert len(stream._finished("ledger")) > 2
    pairs = [
        (stream.accepted(), batch_events.accepted_sales_events(spark, sf_small)),
        (stream.late(), batch_events.late_sales_events(spark, sf_small)),
        (stream.watermarks(), batch_events.file_watermarks(spark, sf_small)),
        (stream.ledger().drop("processed_at"), batch_events.processed_files_ledger(spark, sf_small).drop("processed_at")),
    ]
    for got, want in pairs:
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert stream.summary().collect() == batch_events.stream_summary(spark, sf_small).collect()


def test_no_event_files_is_an_error(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    with pytest.raises(FileNotFoundError, match="no event files"):
        _stream(spark, src, os.path.join(scratch, "out")).run()


def test_stream_over_a_folder_of_part_files(spark, sf_small, scratch):
    from possum.plans import events as batch_events

    folder = os.path.join(scratch, "tables")
    spark.read.parquet(os.path.join(sf_small, "pos_events.parquet")).repartition(4) \
        .write.parquet(os.path.join(folder, "pos_events.parquet"))
    got = batch_events.sales_event_stream(spark, folder)
    want = batch_events.accepted_sales_events(spark, sf_small)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_ledger_in_progress_is_not_read(spark, scratch):
    src, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.makedirs(src)
    write_files(src, [1, 2, 3, 4])
    stream = _stream(spark, src, out).run()
    for sink in ("ledger", "firsts", "events", "windows", "published"):
        os.makedirs(os.path.join(stream.base, sink, "batch_id=7", "_temporary"))
    _check_outputs(stream)


def test_routing_does_not_shuffle_the_events(spark, data_root):
    from possum.plans import events as batch_events

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "102400")
    try:
        plan = batch_events.routed_events(spark, os.path.join(data_root, "sf0.1"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_each_batch_updates_sinks_and_windows_alone(spark, scratch):
    """Files arrive one by one. After each, the windows equal those of all accepted events,
    and the new batch holds only events that no earlier batch published."""
    src, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.makedirs(src)
    published = []
    for i in (1, 2, 3, 4):
        write_files(src, [i])
        stream = _stream(spark, src, out).run()
        whole = routing.sales_by_window(stream.accepted())
        assert sorted(stream.windows().collect()) == sorted(whole.collect())
        newest = f"{stream.base}/events/batch_id={i - 1}"
        published.append(sorted(r.event_id for r in spark.read.parquet(newest).collect()))
    assert published == [["E01", "E02", "E03"], ["E04", "E05", "E06"], ["E07", "E08", "E09"], ["E10"]]
    _check_outputs(stream)


@pytest.mark.parametrize("step", ["process_batch", "publish_batch"])
def test_a_batch_that_fails_after_writing_is_repeated_without_loss(spark, scratch, monkeypatch, step):
    """The stream stops after a batch wrote its output, more files arrive, and it starts again."""
    src, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.makedirs(src)
    write_files(src, [1])
    _stream(spark, src, out).run()
    write_files(src, [2, 3])
    whole = getattr(EventStream, step)

    def stops(self, batch, batch_id):
        whole(self, batch, batch_id)
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(EventStream, step, stops)
        with pytest.raises(Exception, match="stopped for the test"):
            _stream(spark, src, out).run()
    write_files(src, [4])
    _check_outputs(_stream(spark, src, out).run())


def test_unusual_file_names(spark, scratch):
    """Spaces, commas, plus and percent signs are kept; names that Spark would take as patterns are refused."""
    src, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.makedirs(src)
    names = ["events_batch_a,b.csv", "events_batch_c d+%20.csv"]
    for i, name in enumerate(names, 1):
        with open(os.path.join(src, name), "w") as f:
            f.write(f"{HEADER}\n{FILES[i]}")
    stream = _stream(spark, src, out, max_files_per_trigger=1).run()
    assert sorted(r.file_name for r in stream.ledger().collect()) == names
    assert len(stream._finished("ledger")) == 2
    with open(os.path.join(src, "events_batch_[3].csv"), "w") as f:
        f.write(f"{HEADER}\n{FILES[3]}")
    with pytest.raises(ValueError, match="rename"):
        stream.run()
