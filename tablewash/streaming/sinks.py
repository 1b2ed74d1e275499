"""Idempotent micro-batch sinks for Structured Streaming.

A ``foreachBatch`` function may run again for the same ``batch_id`` after a
failure. Writing each batch into its own ``batch_id=N`` partition with dynamic
partition overwrite makes a replay replace, not duplicate, that batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch to ``path`` under its own ``batch_id`` partition."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("batch_id").parquet(path))
