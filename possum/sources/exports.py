"""Single-file exports: an ordered CSV with a header, or one JSON object.

Spark writes a folder of part files; for a report meant to be opened as one
file the rows are range-sorted, coalesced in order into one task and the
single part file is moved to the requested name. The temporary folder is
this export's own and is removed afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from possum.session import new_run_id
from possum.sources import fs


def _single_file(df: DataFrame, path: str, fmt: str, **options) -> str:
    spark = df.sparkSession
    tmp = f"{path}.writing-{new_run_id()}"
    writer = df.coalesce(1).write.mode("errorifexists")
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.format(fmt).save(tmp)
    parts = [n for n in fs.list_names(spark, tmp) if n.startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {tmp}, found {parts}")
    if not fs.rename(spark, f"{tmp}/{parts[0]}", path):
        raise RuntimeError(f"could not move export to {path}")
    fs.delete_own(spark, tmp)
    return path


def export_csv(df: DataFrame, path: str, order_by: list) -> str:
    """One CSV file with a header, rows in ``order_by`` order, text kept as is."""
    return _single_file(df.orderBy(*order_by), path, "csv", header=True, ignoreLeadingWhiteSpace=False,
                        ignoreTrailingWhiteSpace=False, emptyValue="", escape='"')


def export_json_summary(df: DataFrame, path: str) -> str:
    """A one-row DataFrame as one JSON object, NULL fields kept."""
    return _single_file(df, path, "json", ignoreNullFields=False)
