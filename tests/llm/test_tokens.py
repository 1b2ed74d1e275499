"""Token counts, token files and packing against the tokenizers library."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablewash.llm import packing, token_counts, token_files
from tablewash.llm.pieces import tokenizer_path
from tablewash.llm.ragged import text_slices
from tablewash.session import run_dir

# Made-up fragments that make splitting and normalising hard.
FRAGMENTS = ["a", "B", "é", "é", "́", " ", "  ", "\n", "\t", " ", "'s", "'S", "<|endoftext|>", "<|ENDOFTEXT|>",
             "<|startoftext|>", ",", ".", ",,", "3", "12", "ſ", "K", "İ", "日本", "\U0001f600", "\x1c", "\u0085",
             "aaaaaaa", "!!!", "word", "​", "'ll", "_", "\x00"]


def odd_texts(n: int) -> list[str | None]:
    rng = random.Random(7)
    return [None, "", " ", "x" * 5000, *["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 40))) for _ in range(n)]]


def library_ids(name: str, texts: list[str | None]) -> list[list[int]]:
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_counts_equal_the_library(corpus, prose):
    texts = [*odd_texts(300), prose(700), prose(700)]
    expected = library_ids("byte_bpe_50k.json", texts)
    rows = token_counts.count_tokens(corpus(texts), tokenizer_path("byte_bpe_50k.json")).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in rows} == {
        i: (len((t or "").encode()), len(e), len(e) > 512) for i, (t, e) in enumerate(zip(texts, expected))}


def test_overlapping_pairs_merge_from_the_left():
    merger = token_counts.PairMerger(tokenizer_path("byte_bpe_50k.json"))
    runs = ["a" * n for n in range(1, 40)]
    assert merger.merge([r.encode() for r in runs]).tolist() == [len(x) for x in library_ids("byte_bpe_50k.json", runs)]


@pytest.mark.parametrize("sequence", [16, 2048])
def test_files_hold_every_text_in_id_order(spark, corpus, prose, sequence):
    texts = [*odd_texts(120), prose(900), prose(900)]
    folder, path = run_dir(spark, "files"), tokenizer_path("word_bpe_49k.json")
    manifest = token_files.write_token_files(corpus(texts), folder, path, sequence)
    rows = token_files.read_token_files(manifest, folder, sequence).orderBy("doc_id").collect()
    start = 0
    for row, ids in zip(rows, library_ids("word_bpe_49k.json", texts), strict=True):
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids) + 1, crc([*ids, 1]))
        start += len(ids) + 1


def test_sequences_can_be_mapped_without_a_copy(spark, corpus, prose):
    folder, path = run_dir(spark, "files"), tokenizer_path("word_bpe_49k.json")
    texts = [prose(3000) for _ in range(5)]
    ids = [i for t in library_ids("word_bpe_49k.json", texts) for i in [*t, 1]]
    read = []
    for row in token_files.write_token_files(corpus(texts), folder, path, 64).orderBy("part").collect():
        before = pa.total_allocated_bytes()
        mapped = pa.ipc.open_file(pa.memory_map(row.file + ".arrow"))
        batches = [mapped.get_batch(k) for k in range(mapped.num_record_batches)]
        assert all(b["ids"].type.list_size == 64 and not b["ids"].flatten().to_numpy().flags.owndata for b in batches)
        assert pa.total_allocated_bytes() - before < 1000
        for b in batches:
            read += b["ids"].flatten().to_numpy()[b["mask"].flatten().to_numpy(zero_copy_only=False)].tolist()
    assert read == ids


def test_files_are_read_back_by_a_task_each(spark, corpus, prose):
    folder, path = run_dir(spark, "files"), tokenizer_path("word_bpe_49k.json")
    written = token_files.write_token_files(corpus([prose(30) for _ in range(7)]), folder, path, 64)
    many = written.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(39))))
    read = token_files.read_token_files(many, folder)
    assert read.rdd.getNumPartitions() == many.count() >= 40
    assert read.withColumn("task", F.spark_partition_id()).agg(F.countDistinct("task")).first()[0] >= 40
    assert read.count() == 7 * 40


@pytest.mark.parametrize("folder, path", [("s3a://corpus/tokens?region=us-east-1", "corpus/tokens"), ("/corpus", "/corpus"), ("file:///corpus", "/corpus")])
def test_stores_by_their_spark_names(folder, path):
    assert token_files.open_store(folder)[1] == path


@pytest.mark.parametrize("capacity", [64, 2048])
def test_packed_pieces_cover_each_text_once(corpus, prose, capacity):
    texts = [*odd_texts(60), *[prose(n) for n in (1, 5, 63, 64, 500, 3000)], "same text", "same text"]
    pieces = packing.pack_documents(corpus(texts), tokenizer_path("word_bpe_49k.json"), capacity).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for doc_id, ids in enumerate(library_ids("word_bpe_49k.json", texts)):
        own = sorted(by_doc[doc_id], key=lambda p: p.start)
        assert b"".join(p.ids for p in own) == np.array([*ids, 1], "<u4").tobytes()
        assert [p.start for p in own] == np.cumsum([0, *[p.length for p in own]])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {len(ids) + 1}
    for held in by_sequence.values():
        held.sort(key=lambda p: p.offset)
        assert [p.offset for p in held] == np.cumsum([0, *[p.length for p in held]])[:-1].tolist()
        assert sum(p.length for p in held) <= capacity
    total = sum(p.length for p in pieces)
    assert len(by_sequence) * capacity - total < capacity + 0.03 * total


@pytest.mark.parametrize("length", [1, 2, 63, 1000, 2047, 2048, 2049, 10_000])
def test_cuts_add_up_and_are_few(length):
    pieces, number = packing.cut_lengths(np.array([length]), 2048)
    assert pieces.sum() == length and number[0] == len(pieces) <= length // 2048 + 4
    assert all(p in {2048 // k for k in range(1, 2049)} for p in pieces)


def test_empty_table(spark, corpus):
    empty, path = corpus(["x"]).where("false"), tokenizer_path("word_bpe_49k.json")
    folder = run_dir(spark, "files")
    assert token_counts.count_tokens(empty, tokenizer_path("byte_bpe_50k.json")).count() == 0
    assert packing.pack_documents(empty, path).count() == 0
    assert token_files.read_token_files(token_files.write_token_files(empty, folder, path), folder).count() == 0


def test_tokenizer_folder_can_be_given():
    assert tokenizer_path("x.json", "/some/folder") == os.path.join("/some/folder", "x.json")


def test_workers_hold_little_text_at_a_time():
    """Arrays many times the size of a slice are made from it, in every worker of a machine."""
    batch = pa.record_batch([pa.array(range(4000)), pa.array(["word " * 200] * 4000)], ["id", "text"])
    parts = list(text_slices([batch], 1))
    assert pa.Table.from_batches(parts).equals(pa.Table.from_batches([batch]))
    assert max(part.num_rows for part in parts) * 1000 <= 1 << 20
