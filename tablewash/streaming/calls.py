"""Maintain emergency-call counts by township, category and hour as calls arrive.

Event time is the call's own timestamp. A watermark of the allowed lateness
(three days by default) keeps hourly counts open for late calls and lets the
state of older hours be dropped, so state stays bounded on an endless stream.
Counts are emitted in update mode: every micro-batch writes the new totals of
the hours it touched, and the current table is the latest total per key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewash.functions.times import parse_iso_hour_ntz, parse_iso_utc
from tablewash.plans.calls import call_category
from tablewash.streaming.sinks import write_batch

DEFAULT_LATENESS = "3 days"


def hourly_counts(calls: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Streaming aggregate of calls per (township, category, hour)."""
    events = (calls.select("twp", call_category("title").alias("category"),
                           parse_iso_utc("timeStamp").alias("event_time"),
                           parse_iso_hour_ntz("timeStamp").alias("hour"))
              .filter(F.col("event_time").isNotNull())
              .withWatermark("event_time", lateness))
    # The window drives state eviction; the zone-free hour, one per window
    # because event times are read as UTC, is the reported key.
    return (events.groupBy("twp", "category", F.window("event_time", "1 hour").alias("w"), "hour")
            .agg(F.count(F.lit(1)).alias("calls"))
            .select("twp", "category", "hour", "calls"))


def start_counting(spark: SparkSession, source_dir: str, schema, out_dir: str, checkpoint_dir: str,
                   files_per_batch: int | None = 1, lateness: str = DEFAULT_LATENESS,
                   available_now: bool = True) -> StreamingQuery:
    """Count calls from Parquet files landing in ``source_dir``. Without
    ``files_per_batch``, a batch takes all files that wait."""
    reader = spark.readStream.schema(schema)
    src = (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(source_dir)
    counts = hourly_counts(src, lateness)

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, os.path.join(out_dir, "updates"))

    writer = (counts.writeStream.outputMode("update").foreachBatch(emit)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest total per (township, category, hour) across all emitted batches."""
    updates = spark.read.parquet(os.path.join(out_dir, "updates"))
    return updates.groupBy("twp", "category", "hour").agg(F.max_by("calls", "batch_id").alias("calls"))
