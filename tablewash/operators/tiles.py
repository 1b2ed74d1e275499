"""Map tiles that hold few enough marks to draw, finer where marks are dense."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEEPEST = 24
MOST_MARKS = 1000


def _step(from_edge: Column, degrees: int) -> Column:
    """Which of the deepest zoom's steps a distance from the edge lies in; the far edge belongs to the last one.

    Whole numbers of 10^-10 degrees keep marks on a border exact.
    """
    units = (from_edge * 10**10).cast("decimal(20,0)") * F.lit(1 << DEEPEST).cast("decimal(9,0)")
    return F.least(F.call_function("div", units, F.lit(degrees * 10**10).cast("decimal(13,0)")), F.lit((1 << DEEPEST) - 1))


def map_tiles(marks: DataFrame, lat: str = "latitude", long: str = "longitude", most_marks: int = MOST_MARKS) -> DataFrame:
    """Split the world map into four, tile by tile, while a tile holds over ``most_marks`` marks.

    Returns ``zoom``, ``tile_x`` from the west, ``tile_y`` from the north, ``marks`` and ``is_split`` for tiles
    that hold marks. Marks on an inner border belong to the eastern or southern tile; marks off the map take no part.
    """
    exact = marks.select(F.col(lat).cast("decimal(20,10)").alias("lat"), F.col(long).cast("decimal(20,10)").alias("long")) \
        .where("lat between -90 and 90 and long between -180 and 180")
    deepest = exact.groupBy(_step(F.col("long") + 180, 360).alias("x"), _step(90 - F.col("lat"), 180).alias("y")).agg(F.count("*").alias("marks"))
    up = DEEPEST - F.col("zoom")
    tiles = deepest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(DEEPEST)))) \
        .groupBy("zoom", F.call_function("shiftright", "x", up).alias("tile_x"), F.call_function("shiftright", "y", up).alias("tile_y")) \
        .agg(F.sum("marks").alias("marks"))
    full = tiles.where(F.col("marks") > most_marks).select(
        (F.col("zoom") + 1).alias("zoom"), F.col("tile_x").alias("px"), F.col("tile_y").alias("py"))
    parent = tiles.withColumns({"px": F.call_function("shiftright", "tile_x", F.lit(1)), "py": F.call_function("shiftright", "tile_y", F.lit(1))})
    drawn = parent.join(full, ["zoom", "px", "py"], "left_semi").unionByName(parent.where("zoom = 0"))
    return drawn.select("zoom", "tile_x", "tile_y", "marks", ((F.col("marks") > most_marks) & (F.col("zoom") < DEEPEST)).alias("is_split"))
