"""Count byte-pair tokens by merging all distinct pieces of a batch at once.

The pieces that the vocabulary's split pattern yields are held as one ragged
array of symbols. In each round every piece merges its lowest-ranked pair, all
pieces at the same time; what is left when no pair has a rank are the tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm.pieces import Memo, tokenizer_path
from tablewash.llm.ragged import offsets, owners, text_slices
from tablewash.sources.tables import read_table

# The split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_RANK = np.iinfo(np.int64).max


def byte_symbols() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class PairMerger:
    """Token counts for a byte-level vocabulary in a tokenizers file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        ids, merges = stored["model"]["vocab"], stored["model"]["merges"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in merges]
        self.of_byte = np.array([ids[c] for c in byte_symbols()], np.int64)
        self.n_ids = max(ids.values()) + 1
        pairs = np.array([ids[a] * self.n_ids + ids[b] for a, b in merges], np.int64)
        merged = np.array([ids[a + b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks, self.merged = pairs[order], order.astype(np.int64), merged[order]
        special = [regex.escape(t["content"]) for t in stored["added_tokens"] if t["special"]]
        self.special = {t["content"] for t in stored["added_tokens"]}
        self.find = regex.compile("|".join([*special, PATTERN])).findall if not special else self._around(special)
        self.memo = Memo(self._count_new, np.int64)

    def _around(self, special: list[str]):
        """Pieces of a text whose special strings are tokens of their own and end the pieces beside them."""
        cut, pieces = regex.compile("(" + "|".join(special) + ")"), regex.compile(PATTERN).findall

        def find(text: str) -> list[str]:
            if not any(s in text for s in self.special):
                return pieces(text)
            return [p for part in cut.split(text) for p in ([part] if part in self.special else pieces(part))]
        return find

    def _count_new(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = pieces.to_pylist()
        whole = np.fromiter((s in self.special for s in strings), bool, len(strings))
        return np.where(whole, 1, self.merge([s.encode() for s in strings])), np.ones(len(strings), np.int64)

    def merge(self, pieces: list[bytes]) -> np.ndarray:
        """The number of tokens of each piece."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        counts, symbols = lengths.copy(), self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        piece = owners(lengths)
        while len(symbols) > 1:
            key = symbols[:-1] * self.n_ids + symbols[1:]
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            rank = np.where((self.pairs[at] == key) & (piece[:-1] == piece[1:]), self.ranks[at], NO_RANK)
            starts = np.flatnonzero(np.diff(piece, prepend=-1))
            lowest = np.minimum.reduceat(np.append(rank, NO_RANK), starts)
            sizes = np.diff(np.append(starts, len(piece)))
            chosen = np.flatnonzero((rank == np.repeat(lowest, sizes)[:-1]) & (rank < NO_RANK))
            # In a run such as "aaaa" neighbouring pairs overlap: every other one merges.
            run = np.flatnonzero(np.diff(chosen, prepend=-2) != 1)
            place = np.arange(len(chosen)) - np.repeat(run, np.diff(np.append(run, len(chosen))))
            chosen = chosen[place % 2 == 0]
            symbols[chosen] = self.merged[at[chosen]]
            counts -= np.bincount(piece[chosen], minlength=len(counts))
            keep = np.repeat(lowest < NO_RANK, sizes)
            keep[chosen + 1] = False
            symbols, piece = symbols[keep], piece[keep]
        return counts

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text; NULL has none."""
        found = [self.find(t) if t else [] for t in texts.to_pylist()]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        coded = pa.array([p for pieces in found for p in pieces], pa.string()).dictionary_encode()
        counts = self.memo.flat[:0] if not len(coded) else self._counts(coded)
        upto, bounds = offsets(counts), offsets(lengths)
        return upto[bounds[1:]] - upto[bounds[:-1]]

    def _counts(self, coded: pa.DictionaryArray) -> np.ndarray:
        rows = self.memo.find(coded.dictionary)
        return self.memo.flat[self.memo.starts[rows]][coded.indices.to_numpy()]


_MERGERS: dict[str, PairMerger] = {}


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``n_bytes``, ``n_tokens`` and ``over_limit`` of every text, next to its id.

    Counts equal those of the tokenizers library without added tokens; a
    special token's string inside a text counts as one token. NULL counts as
    empty, repeated rows are counted each, other columns are left aside.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_file not in _MERGERS:
            _MERGERS[tokenizer_file] = PairMerger(tokenizer_file)
        for part in text_slices(batches, 1):
            yield pa.record_batch([part.column(0), part.column(2), pa.array(_MERGERS[tokenizer_file].count(part.column(1)))],
                                  ["id", "n_bytes", "n_tokens"])

    n_bytes = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint")
    wanted = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), n_bytes.alias("n_bytes"))
    kind = wanted.schema["id"].dataType.simpleString()
    return wanted.mapInArrow(count, f"id {kind}, n_bytes bigint, n_tokens bigint").select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def token_counts_query(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document for the byte-level vocabulary, and whether it exceeds 512 tokens."""
    return count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
