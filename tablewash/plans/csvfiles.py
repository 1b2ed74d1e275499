"""Landed CSV files (held as text lines): staging, header catalog, type
inference, and typed records for the heart-study, customer and vehicle files."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions import text as T
from tablewash.operators.audit import append_log
from tablewash.session import cut_lineage, run_dir
from tablewash.sources import csv_text
from tablewash.sources.tables import read_table


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan the landed CSV files held as text lines."""
    return read_table(spark, tables_dir, "csv_lines")


def all_records(lines_df: DataFrame) -> DataFrame:
    """``file_path, row_id, n_fields, fields`` for every record; ``row_id`` 0 is the header."""
    return csv_text.parse_records(csv_text.records(lines_df))


def parsed_records(lines_df: DataFrame) -> DataFrame:
    """``file_path, row_id, n_fields, fields`` for every data record."""
    return all_records(lines_df).where("row_id > 0")


def with_header(recs: DataFrame) -> DataFrame:
    """The data records with their file's names, from all records."""
    return recs.where("row_id > 0").join(csv_text.headers(recs), "file_path")


def field(name: str) -> Column:
    """The record's value under header ``name``, by the header's position."""
    pos = F.array_position(F.col("header"), F.lit(name))
    return F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))


# Layout of the stored records; row_id 0 is a file's header.
RECORDS_SCHEMA = "file_path string, row_id bigint, n_fields int, fields array<string>"


def column_names(recs: DataFrame) -> DataFrame:
    """Each file's column names: ``file_path``, ``header``; an empty name becomes ``column_N``."""
    named = F.transform("header", lambda name, i: F.when(name == "", F.concat(F.lit("column_"), i + 1)).otherwise(name))
    return csv_text.headers(recs).withColumn("header", named)


def with_names(recs: DataFrame) -> DataFrame:
    """The data records with the column names of their own file."""
    return recs.where("row_id > 0").join(column_names(recs), "file_path")


def kind_columns(recs: DataFrame) -> dict[str, list[str]]:
    """The column names of each file kind (file name) over all its files, in order of first appearance."""
    kind = csv_text.file_name(F.col("file_path")).alias("kind")
    names = column_names(recs).select(kind, "file_path", F.posexplode("header").alias("place", "name")) \
        .groupBy("kind", "name").agg(F.min(F.struct("file_path", "place")).alias("first"))
    found: dict[str, list[str]] = {}
    for row in sorted(names.collect(), key=lambda r: r["first"]):
        found.setdefault(row["kind"], []).append(row["name"])
    return found


def stage_by_kind(recs: DataFrame, out_dir: str) -> dict[str, str]:
    """Write one all-text staging table per file kind, each field under its name in its own file's header.

    ``recs`` has a column ``kind`` by which its files are stored. The surrogate
    ``id`` is unique and rises in load order (files in path order, records in
    file order), with gaps. Returns kind -> table path.
    """
    paths = {}
    named = with_names(recs)
    for kind, columns in kind_columns(recs).items():
        paths[kind] = os.path.join(out_dir, "staged", kind.replace(".", "_"))
        rows = named.where(F.col("kind") == kind).orderBy("file_path", "row_id")
        (rows.select((F.monotonically_increasing_id() + 1).alias("id"), "file_path", "row_id", *[field(c).alias(c) for c in columns])
         .write.mode("errorifexists").parquet(paths[kind]))
    return paths


def load_log(recs: DataFrame) -> DataFrame:
    """Log rows: data records loaded per file."""
    loaded = recs.groupBy("file_path").agg(F.count_if(F.col("row_id") > 0).alias("affected_rows"))
    return loaded.select(F.current_date().alias("cleaning_date"), F.lit("stage csv file").alias("operation"),
                         "affected_rows", F.concat(F.lit("loaded "), F.col("file_path")).alias("notes"))


def stage_lines(lines_df: DataFrame, out_dir: str) -> DataFrame:
    """Parse files held as lines; write their records, the per-kind staging tables and
    the load log under ``out_dir``; return the written data records."""
    path = os.path.join(out_dir, "records")
    kind = csv_text.file_name(F.col("file_path"))
    all_records(lines_df).withColumn("kind", kind).write.mode("errorifexists").partitionBy("kind").parquet(path)
    recs = lines_df.sparkSession.read.schema(f"{RECORDS_SCHEMA}, kind string").parquet(path)
    stage_by_kind(recs, out_dir)
    append_log(load_log(recs), os.path.join(out_dir, "audit_log"))
    return recs.where("row_id > 0").drop("kind")


def stage_csv_files_query(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every landed file's data records, staged as by :func:`stage_lines`."""
    return stage_lines(lines(spark, tables_dir), output_dir or run_dir(spark, "csv_staging"))


def header_catalog_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed file's column names with their positions, from its header line."""
    return csv_text.header_catalog(lines(spark, tables_dir))


def infer_types(recs: DataFrame, headers: DataFrame) -> DataFrame:
    """Per file and header column: NULL count and the narrowest type all non-NULL
    values fit (int, bigint, double, else string); values are not trimmed."""
    n_recs = recs.groupBy("file_path").agg(F.count(F.lit(1)).alias("__records"))
    long = recs.select("file_path", F.posexplode("fields").alias("__pos", "value")).select(
        "file_path", (F.col("__pos") + 1).cast("int").alias("position"), "value")
    v = F.col("value")
    is_int = v.rlike(T.INT_PATTERN)
    stats = long.groupBy("file_path", "position").agg(
        F.count(v).alias("__nn"),
        F.count_if(v.isNotNull() & ~(is_int & v.try_cast("int").isNotNull())).alias("__not_int"),
        F.count_if(v.isNotNull() & ~(is_int & v.try_cast("bigint").isNotNull())).alias("__not_long"),
        F.count_if(v.isNotNull() & ~v.rlike(T.DECIMAL_PATTERN)).alias("__not_double"))
    full = headers.join(n_recs, "file_path", "left").join(stats, ["file_path", "position"], "left")
    nn = F.coalesce(F.col("__nn"), F.lit(0))
    kind = (F.when(nn == 0, F.lit("string")).when(F.col("__not_int") == 0, F.lit("int"))
            .when(F.col("__not_long") == 0, F.lit("bigint")).when(F.col("__not_double") == 0, F.lit("double"))
            .otherwise(F.lit("string")))
    return full.select("file_path", "position", "column_name", kind.alias("inferred_type"),
                       (F.coalesce(F.col("__records"), F.lit(0)) - nn).alias("null_count"))


def infer_csv_types_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The narrowest type each landed file's columns fit, with their NULL counts."""
    recs = cut_lineage(all_records(lines(spark, tables_dir)), "csv_records")
    return infer_types(recs.where("row_id > 0"), csv_text.positions(csv_text.headers(recs)))


def records_of(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Parsed records, with their file's header, of the landed files with one file name."""
    src = lines(spark, tables_dir)
    src = src.filter(csv_text.file_name(F.col("file_path")) == name)
    return with_header(cut_lineage(all_records(src), "csv_records"))


def _int(name: str, to: str = "int") -> Column:
    return T.parse_int(field(name), trim=False, to=to)


def _flag(name: str, true: str, false: str) -> Column:
    v = field(name)
    return F.when(v == true, F.lit(True)).when(v == false, F.lit(False))


def heart_records_typed_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heart-study records: flags to booleans, impossible zero pressure and cholesterol to NULL."""
    df = records_of(spark, tables_dir, "heart.csv")
    return df.select(
        "file_path", "row_id", _int("Age").alias("age"), field("Sex").alias("sex"),
        field("ChestPainType").alias("chest_pain_type"),
        F.nullif(_int("RestingBP"), F.lit(0)).alias("resting_bp"),
        F.nullif(_int("Cholesterol"), F.lit(0)).alias("cholesterol"),
        _flag("FastingBS", "1", "0").alias("fasting_bs"), field("RestingECG").alias("resting_ecg"),
        _int("MaxHR").alias("max_hr"), _flag("ExerciseAngina", "Y", "N").alias("exercise_angina"),
        T.parse_double(field("Oldpeak"), trim=False).alias("oldpeak"), field("ST_Slope").alias("st_slope"),
        _flag("HeartDisease", "1", "0").alias("heart_disease"))


def customer_records_typed_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shop-customer records: an impossible zero age and a blank profession are missing."""
    df = records_of(spark, tables_dir, "customers.csv")
    return df.select(
        "file_path", "row_id", _int("CustomerID", "bigint").alias("customer_id"),
        T.null_blank(field("Gender")).alias("gender"), F.nullif(_int("Age"), F.lit(0)).alias("age"),
        _int("Annual Income ($)", "bigint").alias("annual_income_usd"),
        _int("Spending Score (1-100)").alias("spending_score"),
        T.null_blank(field("Profession")).alias("profession"),
        _int("Work Experience").alias("work_experience"), _int("Family Size").alias("family_size"))


# Value shapes of vehicle measurements: number, unit, and engine speed.
ENGINE_SHAPE = r"^([0-9]+) +(?i:cc)\z"
POWER_SHAPE = r"^([0-9]+(?:\.[0-9]+)?) +(?i:bhp) +@ +([0-9]+) +(?i:rpm)\z"
TORQUE_SHAPE = r"^([0-9]+(?:\.[0-9]+)?) +(?i:nm) +@ +([0-9]+) +(?i:rpm)\z"


def _part(v: Column, pattern: str, group: int, to: str) -> Column:
    return F.when(v.rlike(pattern), F.regexp_extract(v, pattern, group).try_cast(to))


def vehicle_measures(engine: Column, power: Column, torque: Column) -> dict[str, Column]:
    """The numbers in engine, power and torque text, named with their units."""
    return {"engine_cc": _part(engine, ENGINE_SHAPE, 1, "int"),
            "max_power_bhp": _part(power, POWER_SHAPE, 1, "double"), "max_power_rpm": _part(power, POWER_SHAPE, 2, "int"),
            "max_torque_nm": _part(torque, TORQUE_SHAPE, 1, "double"), "max_torque_rpm": _part(torque, TORQUE_SHAPE, 2, "int")}


def vehicle_unit_split_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle engine, power and torque text split into numbers without units."""
    df = records_of(spark, tables_dir, "vehicles.csv")
    measures = vehicle_measures(field("Engine"), field("Max Power"), field("Max Torque"))
    return df.select("file_path", "row_id", field("Make").alias("make"), field("Model").alias("model"),
                     *[c.alias(name) for name, c in measures.items()])
