"""Session settings and the shared working folder.

Timestamps in this library are zone-less (``timestamp_ntz``) and mean UTC,
so no result depends on the session time zone; ``configure`` still sets UTC
so that anything a user adds on top behaves the same way.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
ARROW_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Keeps what streams remember on the executors' disks; the default holds all of it in memory.
ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs assume: UTC, ANSI casts, adaptive execution, stream state on disk."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE)
    return spark


def pass_small_batches(spark: SparkSession) -> None:
    """Pass rows to Python functions some 4 MB at a time, from now on in this session.

    By default a batch of long texts has 64 MB, which every running task holds several times,
    in the executor and in its Python workers.
    """
    spark.conf.set(ARROW_BYTES_KEY, "4m")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep state write below it. It must be shared by
    all executors, so a missing setting is an error rather than a silent
    fall-back to a machine-local folder.
    """
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder all executors share"
        )
    return path.rstrip("/")


def new_run_id() -> str:
    """A run id that sorts by creation time and is unique across drivers."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def run_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/possum/{job}/{run_id or new_run_id()}"


def checkpointed(df):
    """Materialize ``df`` once into the shared checkpoint folder and cut its lineage.

    Used for small intermediates that several branches of one result read,
    so the work before them runs once. The checkpoint is reliable (written to
    ``spark.checkpoint.dir``), so losing an executor afterwards does not
    recompute the upstream work.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once as Parquet in the shared folder and read it back.

    Later steps then know its true size, and a lost executor costs none of the
    work before it.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
