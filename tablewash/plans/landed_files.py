"""Load landed CSV files into typed tables and account for each of their records."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.operators.audit import append_log
from tablewash.plans import csvfiles
from tablewash.session import run_dir
from tablewash.sources import csv_text

NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# The columns of each kind of file that hold numbers; of customers, those that don't.
HEART_NUMBERS = ["Age", "RestingBP", "Cholesterol", "FastingBS", "MaxHR", "Oldpeak", "HeartDisease"]
VEHICLE_NUMBERS = ["Price", "Year", "Kilometer", "Length", "Width", "Height", "Seating Capacity", "Fuel Tank Capacity"]
CUSTOMER_TEXTS = ["Gender", "Profession"]
NUMBERS = {"heart.csv": HEART_NUMBERS.__contains__, "vehicles.csv": VEHICLE_NUMBERS.__contains__,
           "customers.csv": lambda name: name not in CUSTOMER_TEXTS}


def holds_numbers(kind: Column, name: Column) -> Column:
    """``NUMBERS`` for names that stand in a column."""
    return (F.when(kind == "heart.csv", name.isin(HEART_NUMBERS)).when(kind == "vehicles.csv", name.isin(VEHICLE_NUMBERS))
            .otherwise(~name.isin(CUSTOMER_TEXTS)))


def judge_records(recs: DataFrame) -> DataFrame:
    """``recs``, headers included, with their file's ``header`` and the ``reason`` to reject a record, NULL if it fits.

    A record doesn't fit if it has more or fewer fields than the header, or
    text in a column of numbers. Empty fields fit anywhere.
    """
    wrong = F.filter("header", lambda name, i: holds_numbers(F.col("kind"), name) & ~F.coalesce(F.get("fields", i).rlike(NUMBER), F.lit(True)))
    reason = F.when(F.col("n_fields") != F.size("header"), F.concat_ws(" ", "n_fields", F.lit("fields instead of"), F.size("header"))) \
        .when(F.size(wrong) > 0, F.concat(F.lit("no number in "), F.array_join(wrong, ", ")))
    return recs.join(csvfiles.column_names(recs), "file_path").withColumn("reason", F.when(F.col("row_id") > 0, reason))


def load_files(lines: DataFrame, out_dir: str) -> DataFrame:
    """Store the records of all files under ``out_dir`` and return ``records``, ``loaded`` and ``rejected`` per file.

    ``typed/<kind>`` holds the records that fit, numbers as doubles, each field
    under its name in its own file's header; ``rejected`` holds the others with
    the reason; ``audit_log`` has two entries per file. Files of other kinds are
    left aside. A file with nothing but a header counts zero records.
    """
    kind = csv_text.file_name(F.col("file_path"))
    stored, accounts = os.path.join(out_dir, "records"), os.path.join(out_dir, "accounts")
    csvfiles.all_records(lines.where(kind.isin(*NUMBERS))).withColumn("kind", kind) \
        .write.mode("errorifexists").partitionBy("kind").parquet(stored)
    recs = lines.sparkSession.read.schema(f"{csvfiles.RECORDS_SCHEMA}, kind string").parquet(stored)
    judged = judge_records(recs)
    for name, columns in csvfiles.kind_columns(recs).items():
        values = [(csvfiles.field(c).try_cast("double") if NUMBERS[name](c) else csvfiles.field(c)).alias(c) for c in columns]
        judged.where((F.col("kind") == name) & (F.col("row_id") > 0) & F.col("reason").isNull()).select("file_path", "row_id", *values) \
            .write.mode("errorifexists").parquet(os.path.join(out_dir, "typed", name.removesuffix(".csv")))
    judged.where("reason is not null").select("file_path", "row_id", "reason", "fields") \
        .write.mode("errorifexists").parquet(os.path.join(out_dir, "rejected"))
    total, rejected = F.count_if(F.col("row_id") > 0), F.count("reason")
    judged.groupBy("file_path", "kind").agg(total.alias("records"), (total - rejected).alias("loaded"), rejected.alias("rejected")) \
        .write.mode("errorifexists").parquet(accounts)
    counted = lines.sparkSession.read.parquet(accounts)
    steps = F.array(*[F.struct(F.lit(f"{c} records").alias("operation"), F.col(c).alias("affected_rows")) for c in ("loaded", "rejected")])
    append_log(counted.select("file_path", F.explode(steps).alias("step")).select(
        F.current_date().alias("cleaning_date"), "step.*", F.col("file_path").alias("notes")), os.path.join(out_dir, "audit_log"))
    return counted


def landed_files_job_query(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """How many records of every landed file were loaded and how many set aside."""
    return load_files(csvfiles.lines(spark, tables_dir), output_dir or run_dir(spark, "landed_files"))
