"""Corrections of resent events against SQL, and over files that arrive in several runs.

The events are made up for these tests.
"""

from __future__ import annotations

import os

import pytest

from possum.plans import events
from possum.streaming.corrections import BOOK_EVENT_CORRECTIONS_SQL, CorrectionStream
from tests.oracle import assert_matches_sql

HEADER = "event_id,source_pos,location_id,master_item_id,quantity,amount_usd,event_ts,arrival_ts"
#: Amounts of each event in the order in which its copies arrive, by file.
FILES = [
    {"A": ["4.00"], "B": ["5.00", "5.00", "6.00"], "C": ["1.00"]},
    {"A": ["4.00"], "B": ["5.00"], "D": ["2.00"]},
    {"A": ["3.00", "4.00"], "D": ["2.00"], "E": ["9.00"]},
]
BOOKED = [("A", 1, 3, -1.0), ("A", 2, 3, 1.0), ("B", 1, 1, 1.0), ("B", 2, 2, -1.0)]


def write(folder: str, number: int) -> None:
    with open(os.path.join(folder, f"batch_{number}.csv"), "w") as f:
        f.write(HEADER + "\n")
        for event, amounts in FILES[number - 1].items():
            for i, amount in enumerate(amounts):
                f.write(f"{event},toast,1,soup,1,{amount},2026-05-02 08:00:00,2026-05-02 09:{number}{i}:00\n")


def booked(stream: CorrectionStream) -> list[tuple]:
    return sorted((r.event_id, r.correction_no, int(r.source_file[6]), float(r.adjustment_usd)) for r in stream.corrections().collect())


@pytest.mark.parametrize("folder", ["sf_mid", "sf_odd"])
def test_corrections_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(events.book_event_corrections(spark, data_dir), data_dir, BOOK_EVENT_CORRECTIONS_SQL)


def test_one_run_or_many_book_the_same(spark, scratch, monkeypatch):
    """The second run fails after writing; the next one repeats its batch. A run without new files adds nothing."""
    source = os.path.join(scratch, "in")
    os.mkdir(source)
    stream = lambda name, **options: CorrectionStream(spark, source, os.path.join(scratch, name), file_format="csv", **options)
    write(source, 1)
    assert booked(stream("state").run()) == BOOKED[2:3]
    write(source, 2)
    whole = CorrectionStream.publish_batch

    def fail(self, copies, batch_id):
        whole(self, copies, batch_id)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(CorrectionStream, "publish_batch", fail)
        with pytest.raises(Exception, match="stopped"):
            stream("state").run()
    write(source, 3)
    assert booked(stream("state").run()) == BOOKED
    assert booked(stream("state").run()) == BOOKED
    assert booked(stream("other", max_files_per_trigger=1).run()) == BOOKED
