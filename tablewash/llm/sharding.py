"""Deal documents out to shards by jump consistent hashing.

A document's key and the number of shards decide its shard, without a table of
ranges. When shards are appended, documents move only into the new shards, and
only as many as these need for an even share.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions.scan import BLOCK, running_total
from tablewash.sources.tables import read_table

SLOT_BLOCKS = 1024


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, 0 to ``shards`` - 1, of each 64-bit key."""
    state, shard = keys.astype(np.uint64), np.zeros(len(keys), np.int64)
    moving, target = np.arange(len(keys)), np.zeros(len(keys), np.int64)
    while len(moving):
        shard[moving] = target
        state = state * np.uint64(2862933555777941757) + np.uint64(1)
        target = ((target + 1) * (float(1 << 31) / ((state >> np.uint64(33)) + np.uint64(1)).astype(np.float64))).astype(np.int64)
        inside = target < shards
        moving, state, target = moving[inside], state[inside], target[inside]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of each value of ``key``, which may be of any type; NULL is a key of its own."""
    @F.pandas_udf("int")
    def jump(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy().view(np.uint64), shards), dtype="int32")

    return jump(F.xxhash64(key))


def with_slots(assigned: DataFrame, id_col: str, shard_col: str = "shard") -> DataFrame:
    """Add ``slot``, which numbers the rows of each shard from 0 without gaps.

    A shard may hold more rows than one task can sort, so it is numbered in
    ``SLOT_BLOCKS`` blocks by a hash of the id, each after the one before.
    """
    blocks = assigned.withColumn(BLOCK, F.pmod(F.xxhash64(id_col), F.lit(SLOT_BLOCKS)))
    return running_total(blocks, [shard_col], id_col, "slot", inclusive=False)


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id") -> DataFrame:
    """Add to each document its ``shard``, its ``slot`` there and its ``grown_shard``, the shard with one more shard.

    Columns of ``docs`` with these names are replaced. A NULL id counts as one
    key, so its rows share a shard; rows with the same id do, too. No row is
    lost, and an empty table gives an empty result.
    """
    return with_slots(docs.withColumn("shard", shard_of(F.col(id_col), shards))
                      .withColumn("grown_shard", shard_of(F.col(id_col), shards + 1)), id_col)


def document_shards_query(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Shard, slot and checksum of every document, over ``shards`` shards."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"))
    return assign_shards(docs, shards).select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("bigint").alias("slot"), "grown_shard")
