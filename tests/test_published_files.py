"""Files that other programs write and read, and work cut off half-way."""

from __future__ import annotations

import csv
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from possum.functions import format_seconds
from possum.operators import feeds
from possum.plans.basket_job import run_basket_job
from possum.sources.exports import export_csv
from possum.sources.tables import load_csv_by_header, load_csv_positional

NAMES = ['12" Roll', 'say "hi", now', "back\\slash", "a,b", "plain", " padded "]
SCHEMA = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())])


@pytest.mark.parametrize("load", [load_csv_positional, load_csv_by_header])
def test_quotes_and_commas_survive_both_ways(spark, scratch, load):
    path = os.path.join(scratch, "in.csv")
    with open(path, "w", newline="") as f:
        csv.writer(f).writerows([("id", "name"), *enumerate(NAMES)])
    table = load(spark, path, SCHEMA)
    assert [r.name for r in table.orderBy("id").collect()] == NAMES
    out = export_csv(table, os.path.join(scratch, "out.csv"), ["id"])
    with open(out, newline="") as f:
        assert [r["name"] for r in csv.DictReader(f)] == NAMES


def test_basket_job_runs_again_into_the_same_folder(spark, sf_small, scratch):
    first, second = (run_basket_job(spark, sf_small, scratch) for _ in range(2))
    assert first["pairs"] < second["pairs"]
    with open(first["pairs"]) as a, open(second["pairs"]) as b:
        assert a.read() == b.read()


def test_an_alias_of_two_items_stops_the_job(spark, sf_small):
    items = spark.read.parquet(os.path.join(sf_small, "master_items.parquet"))
    twice = items.unionByName(items.limit(1).withColumn("master_item_id", F.lit("RL-twice")))
    lines = spark.read.parquet(os.path.join(sf_small, "clover_transactions.parquet"))
    with pytest.raises(PySparkException, match="names two catalog items"):
        feeds.normalize_clover(lines, twice).collect()


def test_time_text_does_not_depend_on_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("select timestamp_ntz'2026-03-08 02:30:00.5' t").select(format_seconds("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row[0] == "2026-03-08 02:30:00"
