"""Pack token sequences of one length by harmonic packing.

Piece lengths are whole fractions of the capacity: a class k piece is a k-th
of it, so a class k sequence takes exactly k pieces, whichever come along.
Workers fill sequences by counting alone, without looking at each other's
pieces. Documents are cut into the fewest pieces of such lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewash.llm.pieces import END_ID, encoder, tokenizer_path
from tablewash.llm.ragged import offsets, owners, take, text_slices
from tablewash.session import cut_lineage
from tablewash.sources.tables import read_table

CAPACITY = 2048
ID_BYTES = 4
BROADCAST_PLACES = 500_000


@lru_cache
def piece_plans(capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each length below ``capacity``, how many pieces it is cut into and the length of the first.

    The lengths allowed are ``capacity // k`` for every k. The rest after the
    first piece has a plan of its own, so the plans chain.
    """
    allowed = sorted({capacity // k for k in range(1, capacity + 1)})
    count, first = np.zeros(capacity, np.int64), np.zeros(capacity, np.int64)
    for n in range(1, capacity):
        sizes = np.array([a for a in allowed if a <= n])
        best = len(sizes) - 1 - int(np.argmin(count[n - sizes][::-1]))
        count[n], first[n] = count[n - sizes[best]] + 1, sizes[best]
    return count, first


def cut_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut each of ``lengths`` into pieces: the pieces' lengths end to end and their number for each."""
    count, first = piece_plans(capacity)
    full, rest = lengths // capacity, lengths % capacity
    number = full + count[rest]
    pieces, at = np.full(int(number.sum()), capacity, np.int64), offsets(number)[:-1] + full
    while (left := rest > 0).any():
        rest, at = rest[left], at[left]
        pieces[at] = first[rest]
        rest, at = rest - first[rest], at + 1
    return pieces, number


PIECES = "id {}, start bigint, length int, doc_tokens bigint, ids binary, part int, place bigint"


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Token pieces of all documents; ``place`` numbers a task's pieces of each length from 0."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(capacity + 1, np.int64)
        for part in text_slices(batches, 1):
            ids, n_ids = encoder(tokenizer_file).encode(part.column(1), end_id)
            lengths, number = cut_lengths(n_ids, capacity)
            doc, begin = owners(number), offsets(lengths)
            order = np.argsort(lengths, kind="stable")
            groups = np.bincount(lengths, minlength=capacity + 1)
            place = np.empty(len(lengths), np.int64)
            place[order] = np.arange(len(lengths)) - np.repeat(offsets(groups)[:-1], groups) + seen[lengths[order]]
            seen += groups
            raw = pa.py_buffer(ids.astype("<u4"))
            binary = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer((begin * ID_BYTES).astype(np.int32)), raw])
            yield pa.record_batch([
                part.column(0).take(pa.array(doc)), pa.array(begin[:-1] - offsets(n_ids)[doc]), pa.array(lengths.astype(np.int32)),
                pa.array(n_ids[doc]), binary, pa.array(np.full(len(doc), TaskContext.get().partitionId(), np.int32)), pa.array(place),
            ], ["id", "start", "length", "doc_tokens", "ids", "part", "place"])

    wanted = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return wanted.mapInArrow(cut, PIECES.format(wanted.schema["id"].dataType.simpleString()))


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Sequences of at most ``capacity`` tokens from all texts, one row per piece.

    ``ids`` holds the piece's ids as little-endian unsigned 32-bit integers,
    ``start`` its place in the document of ``doc_tokens`` ids, ``sequence_id``
    and ``offset`` its place in the packed sequences. Each length's pieces fill
    sequences by their number. The pieces of the last, unfilled sequence of
    every length (a fixed number at most) are laid end to end and cut anew at
    the capacity. NULL texts count as empty and hold the end id only; rows
    that repeat an id are packed each. An empty table gives an empty result.
    """
    pieces = cut_lineage(cut_documents(docs, tokenizer_file, capacity, end_id, id_col, text_col), "token_pieces")
    by_task = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    tasks = by_task.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))) \
        .withColumn("total", F.sum("n").over(Window.partitionBy("length"))).drop("n")
    per_sequence = F.floor(F.lit(capacity) / F.col("length"))
    by_length = by_task.groupBy("length").agg(F.floor(F.sum("n") / F.first(per_sequence)).alias("sequences"))
    longer = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    first = by_length.withColumn("first", F.coalesce(F.sum("sequences").over(longer), F.lit(0))).drop("sequences")
    places = cut_lineage(tasks.join(first, "length"), "piece_places")
    if places.count() <= BROADCAST_PLACES:  # a row per task and length; a broadcast spares the ids a shuffle
        places = F.broadcast(places)
    ranked = pieces.join(places, ["length", "part"]).withColumn("rank", F.col("before") + F.col("place"))
    whole = F.col("rank") < F.floor(F.col("total") / per_sequence) * per_sequence
    columns = [F.col("id").alias(id_col), "start", F.col("length").cast("bigint").alias("length"), "ids", "doc_tokens"]
    filled = ranked.where(whole).select(*columns, (F.col("first") + F.floor(F.col("rank") / per_sequence)).alias("sequence_id"),
                                        (F.col("rank") % per_sequence * F.col("length")).alias("offset"))
    return filled.unionByName(_lay_end_to_end(ranked.where(~whole), by_length, columns, capacity))


def _lay_end_to_end(pieces: DataFrame, by_length: DataFrame, columns: list, capacity: int) -> DataFrame:
    """Sequences after all filled ones from the few pieces left over, cut where one is full."""
    upto = Window.orderBy(F.desc("length"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    laid = pieces.withColumn("at", F.coalesce(F.sum("length").over(upto), F.lit(0)))
    last = F.col("at") + F.col("length") - 1
    shared = laid.withColumn("nth", F.explode(F.sequence(F.floor(F.col("at") / capacity), F.floor(last / capacity)))) \
        .crossJoin(F.broadcast(by_length.agg(F.sum("sequences").alias("filled"))))
    begin = F.greatest(F.col("nth") * capacity, F.col("at"))
    size = F.least((F.col("nth") + 1) * capacity, last + 1) - begin
    skipped = begin - F.col("at")
    cut = F.substring(F.col("ids"), (skipped * ID_BYTES + 1).cast("int"), (size * ID_BYTES).cast("int"))
    return shared.select(columns[0], (F.col("start") + skipped).alias("start"), size.alias("length"), cut.alias("ids"),
                         "doc_tokens", (F.col("filled") + F.col("nth")).alias("sequence_id"),
                         (begin - F.col("nth") * capacity).alias("offset"))


def packed_pieces(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    return pack_documents(docs, tokenizer_file).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents_query(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packed_pieces(read_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json", tokenizer_dir))
