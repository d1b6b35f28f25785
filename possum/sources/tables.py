"""Readers for the raw tables, CSV loaders and input checks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from possum import schemas
from possum.sources import fs


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def require_inputs(spark: SparkSession, paths: Iterable[str]) -> None:
    """Fail naming every missing input, before anything is read."""
    missing = [p for p in paths if not fs.exists(spark, p)]
    if missing:
        raise FileNotFoundError("missing inputs: " + ", ".join(missing))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw Parquet table and bind its declared columns by name.

    Selecting the declared columns with casts keeps the schema fixed even if
    a writer adds columns or widens a type, and lets Parquet prune the rest.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    schema = schemas.RAW_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_tables(spark: SparkSession, data_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}


def read_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three vendor exports, keyed by vendor."""
    return {v: read_table(spark, data_dir, t) for v, t in schemas.FEED_TABLES.items()}


def _csv_reader(spark: SparkSession):
    """Standard CSV with a header: quotes inside quotes are doubled, quoted fields keep their
    line breaks and outer spaces. A line with too few or too many fields fails the read.

    Files may end lines in either way; inside a field, a carriage return and line feed read as
    a line feed. As a line break may belong to a field, each file is read by one task.
    """
    return spark.read.options(
        header=True, escape='"', multiLine=True, mode="FAILFAST", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def load_csv_positional(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Typed CSV load that skips the header and binds columns by position.

    A bad value fails the read; a missing file is an error.
    """
    require_inputs(spark, [path])
    return _csv_reader(spark).schema(schema).csv(path)


def load_csv_by_header(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Typed CSV load that binds columns by header name, in any order.

    Every column is read as text first, then cast by name, so a file whose
    columns come in another order gives the same rows. ANSI casts make an
    unparsable value an error.
    """
    raw = scan_csv_strings(spark, [path])
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{path}: header lacks columns {missing}")
    return raw.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def scan_csv_strings(spark: SparkSession, paths: list[str]) -> DataFrame:
    """All columns of CSV files as text, after checking that all files exist."""
    require_inputs(spark, paths)
    return _csv_reader(spark).csv(paths)


def stamp_loaded_at(df: DataFrame, at=None) -> DataFrame:
    """Add the load time to every row (a fixed value when given, for tests)."""
    value = F.lit(at).cast("timestamp_ntz") if at is not None else F.localtimestamp()
    return df.withColumn("loaded_at", value)


def read_count_manifest(spark: SparkSession, path: str, section: str = "tables") -> DataFrame:
    """Expected counts from a JSON manifest such as ``{"tables": {"fact_sales": 10}}``.

    Returns one row per entry of ``section``: (table_name, expected_rows).
    """
    require_inputs(spark, [path])
    schema = f"`{section}` map<string, bigint>"
    doc = spark.read.schema(schema).option("multiLine", True).json(path)
    return doc.select(F.explode(section).alias("table_name", "expected_rows"))
