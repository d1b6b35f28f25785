"""Checks on the batch build's run log (one row per run, one per step)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXPECTED_STEPS = 9


def newest_run(runs: DataFrame) -> DataFrame:
    """The run with the latest ``started_at``, ties to the greatest ``run_id``.

    A maximum over a struct: one partial aggregate per task and a one-row
    result, never a sort of the log. An empty log fails when executed.
    """
    top = runs.agg(F.max(F.struct("started_at", "run_id", "status")).alias("r"))
    return top.select(
        F.when(F.col("r").isNull(), F.raise_error(F.lit("the run log is empty")))
        .otherwise(F.col("r.run_id")).alias("run_id"),
        F.col("r.status").alias("status"),
        F.col("r.started_at").alias("started_at"),
    )


def latest_run_health(runs: DataFrame, steps: DataFrame, expected_steps: int = EXPECTED_STEPS) -> DataFrame:
    """Status, recorded steps and unsuccessful steps of the newest run."""
    newest = newest_run(runs)
    stats = steps.join(F.broadcast(newest.select("run_id")), "run_id", "left_semi").agg(
        F.count(F.lit(1)).alias("step_count"),
        F.count_if(F.col("status") != "success").alias("unsuccessful_steps"),
    )
    return newest.select(
        "run_id", "status", "started_at",
        stats.select("step_count").scalar().cast("bigint").alias("step_count"),
        stats.select("unsuccessful_steps").scalar().cast("bigint").alias("unsuccessful_steps"),
    ).withColumn(
        "healthy",
        (F.col("status") == "success") & (F.col("step_count") == expected_steps) & (F.col("unsuccessful_steps") == 0),
    )


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: NULL rows and total rows, from a single pass."""
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]
    wide = df.agg(F.count(F.lit(1)).alias("__total"), *aggs)
    return wide.select(
        F.lit(table_name).alias("table_name"),
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_rows"))
                           for c in df.columns])),
        F.col("__total").alias("total_rows"),
    )


def run_log_null_counts(runs: DataFrame, steps: DataFrame) -> DataFrame:
    return null_counts(runs, "pipeline_runs").unionByName(null_counts(steps, "step_runs"))


def orphan_step_runs(runs: DataFrame, steps: DataFrame) -> DataFrame:
    """Step rows whose run id has no run row."""
    return steps.join(runs.select("run_id"), "run_id", "left_anti").select("run_id", "step_name", "status")


def step_timings(steps: DataFrame) -> DataFrame:
    """Per step name: executions, failures, completions and elapsed seconds."""
    seconds = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("completed_at")) / F.lit(1e6)
    return steps.groupBy("step_name").agg(
        F.count(F.lit(1)).alias("executions"),
        F.count_if(F.col("status") == "failed").alias("failures"),
        F.count("completed_at").alias("completed"),
        F.sum(seconds).cast("double").alias("total_seconds"),
        F.max(seconds).cast("double").alias("max_seconds"),
    )


LATEST_RUN_HEALTH_SQL = """
WITH n AS (SELECT run_id, status, started_at FROM pipeline_runs ORDER BY started_at DESC, run_id DESC LIMIT 1),
s AS (SELECT COUNT(*) AS step_count, COUNT(*) FILTER (WHERE status <> 'success') AS unsuccessful_steps
      FROM step_runs WHERE run_id = (SELECT run_id FROM n))
SELECT n.run_id, n.status, n.started_at, s.step_count, s.unsuccessful_steps,
       n.status = 'success' AND s.step_count = 9 AND s.unsuccessful_steps = 0 AS healthy
FROM n, s
"""

RUN_LOG_NULL_COUNTS_SQL = """
SELECT table_name, column_name, null_rows, total_rows FROM (
  UNPIVOT (SELECT COUNT(*) - COUNT(run_id) AS run_id, COUNT(*) - COUNT(started_at) AS started_at,
                  COUNT(*) - COUNT(completed_at) AS completed_at, COUNT(*) - COUNT(status) AS status,
                  COUNT(*) - COUNT(error_text) AS error_text FROM pipeline_runs)
  ON COLUMNS(*) INTO NAME column_name VALUE null_rows
) x CROSS JOIN (SELECT 'pipeline_runs' AS table_name, COUNT(*) AS total_rows FROM pipeline_runs)
UNION ALL
SELECT table_name, column_name, null_rows, total_rows FROM (
  UNPIVOT (SELECT COUNT(*) - COUNT(run_id) AS run_id, COUNT(*) - COUNT(step_name) AS step_name,
                  COUNT(*) - COUNT(step_order) AS step_order, COUNT(*) - COUNT(started_at) AS started_at,
                  COUNT(*) - COUNT(completed_at) AS completed_at, COUNT(*) - COUNT(status) AS status,
                  COUNT(*) - COUNT(rows_affected) AS rows_affected, COUNT(*) - COUNT(error_text) AS error_text
           FROM step_runs)
  ON COLUMNS(*) INTO NAME column_name VALUE null_rows
) y CROSS JOIN (SELECT 'step_runs' AS table_name, COUNT(*) AS total_rows FROM step_runs)
"""

ORPHAN_STEP_RUNS_SQL = """
SELECT run_id, step_name, status FROM step_runs
WHERE run_id NOT IN (SELECT run_id FROM pipeline_runs)
"""

STEP_TIMINGS_SQL = """
SELECT step_name, COUNT(*) AS executions, COUNT(*) FILTER (WHERE status = 'failed') AS failures,
       COUNT(completed_at) AS completed,
       SUM(date_diff('microsecond', started_at, completed_at) / 1e6) AS total_seconds,
       MAX(date_diff('microsecond', started_at, completed_at) / 1e6) AS max_seconds
FROM step_runs GROUP BY 1
"""
