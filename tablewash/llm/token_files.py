"""Token ids in Arrow files of equal-length sequences.

A file holds record batches of two fixed-size lists, ``ids`` and ``mask``, so
sequence k of a mapped file is a slice of one buffer, without copying or
parsing. The last sequence of a file is filled up; its mask is false there. An
index file beside it says where each document's ids lie.

Documents are written in ascending id order. Every task writes files of its
own under names that no other attempt uses, and only files listed in the
manifest count, so lost executors and repeated tasks do no harm.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewash.llm.pieces import END_ID, encoder, tokenizer_path
from tablewash.llm.ragged import offsets, text_slices
from tablewash.session import cut_lineage, run_dir
from tablewash.sources.tables import read_table

SEQUENCE = 2048
MANIFEST = "part int, file string, n_ids bigint, n_docs bigint"
INDEX = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def id_type(path: str) -> pa.DataType:
    """The smallest unsigned type that holds every id of a vocabulary."""
    return pa.uint16() if encoder(path).tokenizer.get_vocab_size() <= 1 << 16 else pa.uint32()


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    folder = re.sub("^s3[an]://", "s3://", folder)  # Hadoop's names for the same store
    return fs.FileSystem.from_uri(folder) if ":" in folder else (fs.LocalFileSystem(), folder)


class SequenceWriter:
    """One file of sequences and its index, written batch by batch."""

    def __init__(self, store: fs.FileSystem, path: str, kind: pa.DataType, length: int):
        self.length, self.kind = length, kind
        self.schema = pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.streams = [store.open_output_stream(path + end) for end in (".arrow", ".index.arrow")]
        self.ids, self.index = pa.ipc.new_file(self.streams[0], self.schema), pa.ipc.new_file(self.streams[1], INDEX)
        self.rest, self.n_ids, self.n_docs = np.zeros(0, kind.to_pandas_dtype()), 0, 0

    def _put(self, ids: np.ndarray, real: int) -> None:
        mask = np.arange(len(ids)) < real
        self.ids.write_batch(pa.record_batch([pa.FixedSizeListArray.from_arrays(pa.array(column, kind), self.length)
                                              for column, kind in ((ids, self.kind), (mask, pa.bool_()))], schema=self.schema))

    def add(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        starts = self.n_ids + offsets(lengths)[:-1]
        self.index.write_batch(pa.record_batch([doc_ids.cast(pa.int64()), pa.array(starts), pa.array(lengths)], schema=INDEX))
        waiting = np.concatenate([self.rest, ids.astype(self.rest.dtype)])
        full = len(waiting) // self.length * self.length
        if full:
            self._put(waiting[:full], full)
        self.rest, self.n_ids, self.n_docs = waiting[full:], self.n_ids + len(ids), self.n_docs + len(lengths)

    def close(self) -> None:
        if len(self.rest):
            self._put(np.pad(self.rest, (0, self.length - len(self.rest))), len(self.rest))
        for part in (self.ids, self.index, *self.streams):
            part.close()


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, sequence: int = SEQUENCE,
                      end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode all texts, write them under ``folder`` and return the manifest: ``part``, ``file``, ``n_ids``, ``n_docs``.

    Files follow each other in id order; ``file`` names the pair without its
    endings. NULL texts count as empty and hold the end id only. Rows with a
    NULL id come first; rows that repeat an id lie side by side. Other columns
    are left aside. An empty table writes no file.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        writer, name = None, f"{path}/tokens-{uuid.uuid4().hex}"
        for part in text_slices(batches, 1):
            if writer is None:
                store.create_dir(path, recursive=True)
                writer = SequenceWriter(store, name, id_type(tokenizer_file), sequence)
            writer.add(part.column(0), *encoder(tokenizer_file).encode(part.column(1), end_id))
        if writer:
            writer.close()
            yield pa.record_batch([pa.array([x], kind) for x, kind in (
                (TaskContext.get().partitionId(), pa.int32()), (name, pa.string()), (writer.n_ids, pa.int64()),
                (writer.n_docs, pa.int64()))], ["part", "file", "n_ids", "n_docs"])

    ordered = docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
    return cut_lineage(ordered.mapInArrow(write, MANIFEST), "token_manifest")


def read_token_files(manifest: DataFrame, folder: str, sequence: int = SEQUENCE) -> DataFrame:
    """Read the files of a manifest back: each document's ``start`` among all ids, ``n_tokens`` and ``ids_crc32``.

    The checksum is over the ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_store(folder)
        for batch in batches:
            for file, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with store.open_input_file(file + ".arrow") as data, store.open_input_file(file + ".index.arrow") as listed:
                    sequences, index = pa.ipc.open_file(data), pa.ipc.open_file(listed)
                    held, at, following = np.zeros(0, np.uint32), 0, 0  # ids from position ``at`` on
                    for k in range(index.num_record_batches):
                        docs = index.get_batch(k)
                        starts, lengths = docs.column(1).to_numpy(), docs.column(2).to_numpy()
                        ends = starts + lengths
                        held, at = held[starts[0] - at:], starts[0]
                        while at + len(held) < ends[-1]:
                            ids = sequences.get_batch(following).column(0).flatten().to_numpy()
                            held, following = np.concatenate([held, ids.astype("<u4")]), following + 1
                        sums = [zlib.crc32(held[a:b]) for a, b in zip(starts - at, ends - at)]
                        yield pa.record_batch([docs.column(0), pa.array(starts + before), docs.column(2), pa.array(sums, pa.int64())],
                                              ["doc_id", "start", "n_tokens", "ids_crc32"])

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before"))
    # A task for each file: Spark would merge partitions of a list this small unless told their number.
    return placed.repartition(max(manifest.count(), 1)).mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_files_query(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents as sequence files, then locate and check each document in them."""
    folder = run_dir(spark, "token_files")
    manifest = write_token_files(read_table(spark, tables_dir, "documents"), folder,
                                 tokenizer_path("word_bpe_49k.json", tokenizer_dir))
    return read_token_files(manifest, folder)
