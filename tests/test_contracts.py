"""Contract checks: reference SQL on clean data, and planted faults."""

from __future__ import annotations

import datetime as dt

import pytest
from possum.plans.batch import daily_menu_sales, fact_lines, staged_lines
from possum.sources.tables import read_table


def _runs(spark, rows):
    return spark.createDataFrame(rows, "run_id string, started_at timestamp_ntz, completed_at timestamp_ntz, "
                                       "status string, error_text string")


def _steps(spark, rows):
    return spark.createDataFrame(rows, "run_id string, step_name string, step_order int, started_at timestamp_ntz, "
                                       "completed_at timestamp_ntz, status string, rows_affected bigint, "
                                       "error_text string")


def test_count_manifest_is_read(spark, scratch):
    import json
    import os

    from possum.sources.tables import read_count_manifest

    path = os.path.join(scratch, "expected_counts.json")
    with open(path, "w") as f:
        json.dump({"tables": {"fact_sales": 10, "daily_menu_sales": 4}, "run": {"steps": 9}}, f, indent=2)
    got = {r.table_name: r.expected_rows for r in read_count_manifest(spark, path).collect()}
    assert got == {"fact_sales": 10, "daily_menu_sales": 4}
