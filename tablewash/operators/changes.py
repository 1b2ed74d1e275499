"""What changed between two snapshots of a table, cell by cell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.session import cut_lineage

BLOCK_IDS = 4096


def snapshot_changes(old: DataFrame, new: DataFrame, id_col: str = "id") -> DataFrame:
    """One row per changed cell: the id, ``change``, ``column_name``, ``old_value`` and ``new_value`` as text.

    Rows match by id, which must be a whole number and unique. A row in one snapshot only gives a single row, ``removed`` or ``added``,
    without column and values. Values compare exactly; NULL equals NULL only. Ids lie in
    blocks of ``BLOCK_IDS``, and only blocks whose hashes differ are compared.
    """
    columns = [c for c in old.columns if c != id_col]
    block = F.floor(F.col(id_col) / BLOCK_IDS).alias("block")
    texts = lambda df: df.select(block, F.col(id_col), F.struct(*[F.col(f"`{c}`").cast("string").alias(c) for c in columns]).alias("cells"))

    def hashes(df: DataFrame, name: str) -> DataFrame:
        # A NULL hashes like no value at all, so whether a cell is filled is hashed as well.
        whole = F.xxhash64(id_col, *[f"cells.`{c}`" for c in columns], *[F.col(f"cells.`{c}`").isNull() for c in columns])
        return texts(df).groupBy("block").agg(F.struct(F.count("*"), F.bit_xor(whole), F.sum(whole.cast("decimal(20,0)"))).alias(name))
    differing = hashes(old, "a").join(hashes(new, "b"), "block", "full").where(~F.col("a").eqNullSafe(F.col("b"))).select("block")
    differing = cut_lineage(differing, "changed_blocks")  # once stored, it is known to be small, and no row is shuffled to find its block
    side = lambda df, name: texts(df).join(differing, "block", "left_semi").select(id_col, F.col("cells").alias(name))
    both = side(old, "before").join(side(new, "after"), id_col, "full")
    whole_row = F.when(F.col("after").isNull(), "removed").when(F.col("before").isNull(), "added")
    cell = lambda c: F.struct(F.lit(c).alias("column_name"), F.col("before")[c].alias("old_value"), F.col("after")[c].alias("new_value"))
    no_cell = F.array(F.struct(*[F.lit(None).cast("string").alias(n) for n in ("column_name", "old_value", "new_value")]))
    cells = F.when(whole_row.isNotNull(), no_cell).otherwise(F.filter(
        F.array(*map(cell, columns)), lambda x: ~x["old_value"].eqNullSafe(x["new_value"])))
    return both.select(id_col, F.coalesce(whole_row, F.lit("changed")).alias("change"), F.inline(cells))
