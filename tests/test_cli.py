"""The command line: a contract report passes or fails with its exit code."""

from __future__ import annotations

import json
import os

from possum.__main__ import main


def test_report_exit_codes(spark, sf_small, scratch):
    good = os.path.join(scratch, "good.json")
    bad = os.path.join(scratch, "bad.json")
    with open(good, "w") as f:
        json.dump({"tables": {"master_items": 30, "stg_pos_transactions": 3400}}, f)
    with open(bad, "w") as f:
        json.dump({"tables": {"master_items": 31}}, f)
    assert main(["report", sf_small, good]) == 0
    assert main(["report", sf_small, bad]) == 1


def test_build_command(spark, sf_small, scratch):
    assert main(["build", sf_small, os.path.join(scratch, "wh")]) == 0
