"""Clean the landed vehicle records and compare prices by drivetrain and transmission."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions import text as T
from tablewash.functions.joins import join_totals
from tablewash.functions.scan import quantiles
from tablewash.operators.audit import CleaningRun, append_log
from tablewash.plans import csvfiles
from tablewash.session import run_dir

# Columns of the cleaned table and the names that the files give them.
TEXTS = {"make": "Make", "model": "Model", "fuel_type": "Fuel Type", "transmission": "Transmission", "location": "Location", "color": "Color",
         "owner": "Owner", "seller_type": "Seller Type", "drivetrain": "Drivetrain"}
NUMBERS = {"price": "Price", "year": "Year", "driven_km": "Kilometer", "length_mm": "Length", "width_mm": "Width", "height_mm": "Height",
           "seats": "Seating Capacity", "fuel_tank_l": "Fuel Tank Capacity"}
MEASURES = {"engine": "Engine", "power": "Max Power", "torque": "Max Torque"}
QUARTILES = {"price_q1": 0.25, "price_median": 0.5, "price_q3": 0.75}


def price_report(vehicles: DataFrame) -> DataFrame:
    """Vehicles, quartiles of their price, and outliers per drivetrain and transmission, each NULL a value of its own.

    Outliers lie over one and a half interquartile ranges outside the quartiles,
    which count them, too. Without any price, the quartiles are NULL.
    """
    keys = ["drivetrain", "transmission"]
    counts = vehicles.groupBy(*keys, "price").agg(F.count("*").alias("n"))
    priced = join_totals(counts, quantiles(vehicles, keys, "price", QUARTILES), keys, "left")
    q1, q3 = F.col("price_q1"), F.col("price_q3")
    outside = (F.col("price") < q1 - 1.5 * (q3 - q1)) | (F.col("price") > q3 + 1.5 * (q3 - q1))
    return priced.groupBy(*keys).agg(F.sum("n").alias("vehicles"), *[F.first(q).alias(q) for q in QUARTILES],
                                     F.sum(F.when(outside, F.col("n")).otherwise(0)).alias("outliers"))


def vehicle_market_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the typed vehicles, units in the column names, and the price report; row counts go to an audit log beside them."""
    out = run_dir(spark, "vehicle_market")
    run = CleaningRun(csvfiles.records_of(spark, tables_dir, "vehicles.csv"))
    run.note("name vehicle fields", lambda df: df.select(
        "file_path", "row_id", *[csvfiles.field(name).alias(c) for c, name in (TEXTS | NUMBERS | MEASURES).items()]))
    run.note("split engine, power and torque from their units", lambda df: df.withColumns(
        csvfiles.vehicle_measures(F.col("engine"), F.col("power"), F.col("torque"))).drop(*MEASURES))
    run.note("type vehicle numbers", lambda df: df.withColumns({c: T.parse_double(c, trim=False) for c in NUMBERS}))
    run.finish().write.mode("errorifexists").parquet(f"{out}/cleaned")
    price_report(spark.read.parquet(f"{out}/cleaned")).write.mode("errorifexists").parquet(f"{out}/report")
    report = spark.read.parquet(f"{out}/report")
    run.log_value("store vehicle price report", report.count())
    append_log(run.log(spark), f"{out}/audit_log")
    return report
