"""possum: point-of-sale analytics on Spark.

Turns three vendors' point-of-sale exports into one line-item fact table,
builds daily sales marts and a trailing 30-day item ranking, rebuilds
baskets to count items bought together, routes a stream of sale events by
a per-file watermark, and checks every output against its data contract.

Everything is a plain function from DataFrames to a DataFrame, so Catalyst
plans each job as a whole; the multi-step jobs in ``possum.plans`` and
``possum.streaming`` add publishing, run logs and state on top.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
