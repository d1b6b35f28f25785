"""The basket job on CSV exports, and its results against a user's expected files."""

from __future__ import annotations

import csv
import json
import os

import pytest

from possum import schemas
from possum.__main__ import main
from possum.plans.basket_job import exported_pair_counts, pair_differences, run_basket_job, summary_differences
from possum.sources.tables import load_csv_positional

# Names made up for the test: quotes, commas, line breaks and outer spaces belong to them.
ITEMS = [("A-1", 'Roll, "spicy"'), ("A-2", "Tea\nlarge"), ("A-3", " Soup "), ("A-4", "Rice")]
ORDERS = [("12:00:00", "card", [0, 1]), ("12:00:01", "card", [0, 1, 2, 2]), ("12:00:01", " card", [3]), ("12:05:00", "cash", [2, 3])]


def _write(path, columns, rows):
    with open(path, "w", newline="") as f:
        csv.writer(f).writerows([columns, *rows])


@pytest.fixture()
def exports(scratch):
    _write(f"{scratch}/master_items.csv", ["clover_name", "toast_name", "square_name", "base_price_usd", "category", "master_item_id"],
           [(name, f"T{i}", f"S{i}", "1.00", "rolls", i) for i, name in ITEMS])
    lines = [(time, "2026-04-01", pay, 1, 100, ITEMS[item][1], 1001) for time, pay, items in ORDERS for item in items]
    _write(f"{scratch}/clover_transactions.csv",
           ["txn_time", "txn_date", "payment_method", "quantity", "amount_cents", "item_name", "location_id", "transaction_id"],
           [(*line, f"c{n}") for n, line in enumerate(lines)])
    for vendor in ("square", "toast"):
        _write(f"{scratch}/{vendor}_transactions.csv", [f.name for f in schemas.RAW_SCHEMAS[f"{vendor}_transactions"].fields], [])
    return scratch


def test_quotes_commas_and_line_breaks_survive(spark, exports):
    files = run_basket_job(spark, exports, f"{exports}/out", fmt="csv")
    assert [tuple(r) for r in exported_pair_counts(spark, files["pairs"]).collect()] == [
        ("A-1", "A-2", 2), ("A-1", "A-3", 1), ("A-2", "A-3", 1), ("A-3", "A-4", 1)]
    assert pair_differences(spark, files, files["pairs"]).count() == 0
    assert summary_differences(spark, files, files["summary"]) == {}


def test_dimension_files_keep_line_breaks(spark, scratch):
    _write(f"{scratch}/locations.csv", ["a", "b", "c", "d"], [(1, "Metro, north", "Store\r\n\"One\"", "toast"), (2, "x", "y", "toast")])
    rows = load_csv_positional(spark, f"{scratch}/locations.csv", schemas.LOCATIONS).collect()
    assert [r.location_name for r in rows] == ['Store\n"One"', "y"] and rows[0].metro == "Metro, north"


def test_command_reports_every_difference(spark, exports, capsys):
    same = ["baskets", exports, f"{exports}/out", "--csv"]
    _write(f"{exports}/pairs.csv", ["basket_count", "item_a", "item_b"], [(2, "A-1", "A-2"), (1, "A-3", "A-4"), (1, "A-2", "A-3"), (1, "A-1", "A-3")])
    summary = {"total_baskets": 4, "eligible_baskets": 3, "distinct_item_pairs": 4}
    for name, values in (("good", summary), ("bad", summary | {"total_baskets": 5, "distinct_item_pairs": 3})):
        with open(f"{exports}/{name}.json", "w") as f:
            json.dump(values, f)
    assert main(same + ["--expected-pairs", f"{exports}/pairs.csv", "--expected-summary", f"{exports}/good.json"]) == 0
    assert main(same + ["--expected-summary", f"{exports}/bad.json"]) == 1
    told = capsys.readouterr().err
    assert "total_baskets: expected 5, got 4" in told and "distinct_item_pairs: expected 3, got 4" in told
    _write(f"{exports}/other.csv", ["item_a", "item_b", "basket_count"], [("A-1", "A-2", 3), ("A-1", "A-4", 1), ("A-3", "A-4", 1)])
    assert main(same + ["--expected-pairs", f"{exports}/other.csv"]) == 1
    last = sorted(n for n in os.listdir(f"{exports}/out") if n.startswith("run="))[-1]
    with open(f"{exports}/out/{last}/pair_differences.csv", newline="") as f:
        found = [tuple(r) for r in csv.reader(f)][1:]
    assert found == [("A-1", "A-2", "changed", "3", "2"), ("A-1", "A-3", "unexpected", "", "1"),
                     ("A-1", "A-4", "missing", "1", ""), ("A-2", "A-3", "unexpected", "", "1")]
