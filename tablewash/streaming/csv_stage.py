"""Stage landed CSV files continuously.

Landed files hold text lines ``(file_path, line_no, line)`` and arrive whole.
Each micro-batch is parsed exactly like the batch staging load and appended
to the records table, the per-kind staging tables (columns named from each
file's header) and the load log (rows per file); the stream's checkpoint
records which landed files were consumed, so a restart resumes with the next
file and never repeats or loses one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewash.plans.csvfiles import RECORDS_SCHEMA, all_records, field, kind_columns, load_log, with_names
from tablewash.sources import csv_text
from tablewash.streaming.sinks import write_batch

LINES_SCHEMA = "file_path string, line_no bigint, line string"


def start_staging(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                  files_per_batch: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Start the staging stream over ``landing_dir``; outputs go under ``out_dir``.
    Without ``files_per_batch``, a batch takes all files that wait."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    src = (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(landing_dir)

    def stage(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        records_path = os.path.join(out_dir, "records")
        write_batch(all_records(batch), batch_id, records_path)
        # Later outputs read this batch's written records back instead of parsing again.
        recs = batch.sparkSession.read.schema(RECORDS_SCHEMA).parquet(f"{records_path}/batch_id={batch_id}")
        named = with_names(recs)
        for kind, columns in kind_columns(recs).items():
            rows = named.where(csv_text.file_name(F.col("file_path")) == kind)
            write_batch(rows.select("file_path", "row_id", *[field(c).alias(c) for c in columns]), batch_id, kind_path(out_dir, kind))
        write_batch(load_log(recs), batch_id, os.path.join(out_dir, "audit_log"))

    writer = src.writeStream.foreachBatch(stage).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def staged_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """All data records staged so far: ``file_path, row_id, n_fields, fields``."""
    return spark.read.schema(f"{RECORDS_SCHEMA}, batch_id bigint").parquet(os.path.join(out_dir, "records")) \
        .where("row_id > 0").drop("batch_id")


def kind_path(out_dir: str, kind: str) -> str:
    return os.path.join(out_dir, "staged", kind.replace(".", "_"))


def staged_kind(spark: SparkSession, out_dir: str, kind: str) -> DataFrame:
    """The all-text staging table of one file kind, columns named from its header."""
    return spark.read.parquet(kind_path(out_dir, kind)).drop("batch_id")
