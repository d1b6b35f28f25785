"""The whole basket job: lines, baskets, pair counts and their exports.

One pass over the baskets counts pairs and baskets. These counts are written
below the output folder, and both exports read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from possum import schemas
from possum.operators import baskets, feeds
from possum.session import new_run_id
from possum.sources.exports import export_csv, export_json_summary
from possum.sources.tables import load_csv_by_header, read_table, require_inputs, table_path

INPUTS = ("master_items", *schemas.FEED_TABLES.values())
PAIR_COUNTS = T.StructType(
    [T.StructField("item_a", T.StringType()), T.StructField("item_b", T.StringType()), T.StructField("basket_count", T.LongType())])
METRICS = ("total_baskets", "eligible_baskets", "distinct_item_pairs")


def _inputs(spark: SparkSession, data_dir: str, fmt: str) -> dict[str, DataFrame]:
    if fmt == "csv":
        paths = {n: f"{data_dir.rstrip('/')}/{n}.csv" for n in INPUTS}
        require_inputs(spark, paths.values())
        return {n: load_csv_by_header(spark, path, schemas.RAW_SCHEMAS[n]) for n, path in paths.items()}
    require_inputs(spark, [table_path(data_dir, n) for n in INPUTS])
    return {n: read_table(spark, data_dir, n) for n in INPUTS}


def run_basket_job(spark: SparkSession, data_dir: str, out_dir: str, fmt: str = "parquet") -> dict[str, str]:
    """Build baskets and pair counts from ``data_dir``; export them under ``out_dir``.

    The inputs are ``<name>.parquet`` or, with ``fmt="csv"``, ``<name>.csv`` with a header
    that names the columns, in any order. Fails naming every missing input before reading. Every run writes into a
    folder of its own, ``run=<id>``, the newest last by name. Writes
    ``basket_pair_counts.csv`` (ordered by count descending, then item ids)
    and ``basket_summary.json``; returns their paths.
    """
    tables = _inputs(spark, data_dir, fmt)
    out = f"{out_dir.rstrip('/')}/run={new_run_id()}"
    lines = feeds.basket_lines({v: tables[n] for v, n in schemas.FEED_TABLES.items()}, tables["master_items"])
    baskets.basket_tallies(baskets.build_baskets(lines)).write.mode("errorifexists").parquet(f"{out}/tallies")
    tallies = spark.read.parquet(f"{out}/tallies")
    csv = export_csv(tallies.where("item_b is not null").drop("shared"), f"{out}/basket_pair_counts.csv",
                     [F.desc("basket_count"), F.asc("item_a"), F.asc("item_b")])
    summary = export_json_summary(baskets.basket_summary(tallies), f"{out}/basket_summary.json")
    return {"pairs": csv, "summary": summary}


def exported_pair_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported pair-count CSV back with its declared types; columns are found by name."""
    return load_csv_by_header(spark, path, PAIR_COUNTS)


def pair_differences(spark: SparkSession, files: dict[str, str], expected_pairs: str) -> DataFrame:
    """Where the pair counts that a run exported differ from a user's file of the same form."""
    return baskets.compare_pair_counts(exported_pair_counts(spark, files["pairs"]), exported_pair_counts(spark, expected_pairs))


def summary_differences(spark: SparkSession, files: dict[str, str], expected_summary: str) -> dict[str, tuple[int | None, int | None]]:
    """Expected and actual values of the summary's metrics that differ, by name."""
    read = lambda path: spark.read.schema(", ".join(f"{m} bigint" for m in METRICS)).option("multiLine", True).json(path).first()
    expected, actual = read(expected_summary), read(files["summary"])
    return {m: (expected[m], actual[m]) for m in METRICS if expected[m] != actual[m]}
