"""Identify languages by cross-parsing: how few known phrases does a text take?

For each language, a suffix automaton over a sample of labelled text knows
every string in it. A text is parsed from left to right into the longest
strings that the sample contains. The language that needs the fewest phrases,
each weighted by the bits it takes to point into the sample, wins.

Texts are parsed in segments of equal length, all at the same time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tablewash.llm.ragged import offsets, owners, text_slices
from tablewash.llm.textstats import columns
from tablewash.sources.tables import read_table

# The classifier's bounds: so many labelled documents, then characters, per language.
SAMPLE_DOCS, SAMPLE_CHARS = 100, 30_000
SEGMENT = 256
UNKNOWN = "und"


def letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the lower-cased texts with every run of other ASCII characters as one 0, and each text's length."""
    texts = pc.utf8_lower(pc.fill_null(texts, ""))
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    raw = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    codes = np.where(((raw >= 97) & (raw <= 122)) | (raw >= 128), raw, 0)
    text = owners(lengths)
    keep = (codes > 0) | (np.concatenate([[1], codes[:-1]]) > 0)
    return codes[keep], np.bincount(text[keep], minlength=len(lengths)).astype(np.int64)


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton whose paths from state 0 spell all substrings of ``text``."""
    following, link, length, last = [{}], [-1], [0], 0
    for symbol in text:
        new = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        at, last = last, new
        while at >= 0 and symbol not in following[at]:
            following[at][symbol] = new
            at = link[at]
        if at < 0:
            continue
        target = following[at][symbol]
        if length[target] == length[at] + 1:
            link[new] = target
            continue
        copy = len(following)  # the target stands for longer strings, too: split it
        following.append(dict(following[target]))
        length.append(length[at] + 1)
        link.append(link[target])
        link[new] = link[target] = copy
        while at >= 0 and following[at].get(symbol) == target:
            following[at][symbol] = copy
            at = link[at]
    return following


class CrossParser:
    """Phrase costs of texts in every language of ``samples``."""

    def __init__(self, samples: dict[str, str]):
        """Store each language's transitions.

        Most states lead on by one symbol alone, which stands in ``only`` and
        ``next``. The others have a row in ``table``, as wide as the alphabet
        of their language; the first row of each language leads nowhere.
        """
        self.languages = sorted(samples)
        self.bits, self.code, self.begin, only, onward, rows, tables = np.zeros(len(samples)), [], [], [], [], [], []
        root = used = 0
        for i, language in enumerate(self.languages):
            text = letters(pa.array([samples[language]]))[0].astype(np.uint8)
            self.bits[i] = np.log2(len(text) + 2)
            alphabet = np.unique(text)
            code = np.full(256, len(alphabet), np.int32)  # one code for all bytes that the sample lacks
            code[alphabet] = np.arange(len(alphabet))
            automaton = suffix_automaton(text.tobytes())
            ways = np.array([len(f) for f in automaton])
            state, symbol = owners(ways), np.array([x for f in automaton for x in f], np.int64)
            target = np.array([x for f in automaton for x in f.values()], np.int32) + root
            alone = ways[state] == 1
            row = np.where(ways > 1, np.cumsum(ways > 1), 0) * (len(alphabet) + 1)
            table = np.full((np.count_nonzero(ways > 1) + 1) * (len(alphabet) + 1), -1, np.int32)
            table[row[state[~alone]] + code[symbol[~alone]]] = target[~alone]
            single, following, begin = np.full(len(ways), -1, np.int16), np.zeros(len(ways), np.int32), np.full(256, root, np.int32)
            single[state[alone]], following[state[alone]] = symbol[alone], target[alone]
            begin[symbol[state == 0]] = target[state == 0]
            for parts, part in ((self.code, code), (self.begin, begin), (only, single), (onward, following), (rows, row + used), (tables, table)):
                parts.append(part)
            root, used = root + len(ways), used + len(table)
        self.roots = offsets(np.array([len(x) for x in only]))[:-1]
        self.code, self.begin = np.stack(self.code), np.stack(self.begin)
        self.only, self.next, self.rows, self.table = map(np.concatenate, (only, onward, rows, tables))

    def costs(self, texts: pa.Array) -> np.ndarray:
        """Bits per letter of each text in each language."""
        codes, lengths = letters(texts)
        segments = -(-lengths // SEGMENT)
        text = owners(segments)
        start = offsets(lengths)[:-1][text] + (np.arange(len(text)) - offsets(segments)[:-1][text]) * SEGMENT
        size = np.minimum(offsets(lengths)[1:][text] - start, SEGMENT)
        order = np.argsort(-size, kind="stable")
        start, size, text = start[order], size[order], text[order]
        state = np.repeat(self.roots[:, None].astype(np.int32), len(start), axis=1)
        phrases = np.ones(state.shape, np.int32)
        active = np.searchsorted(-size, -np.arange(SEGMENT), "left")  # segments longer than each step
        for step in range(int(size.max(initial=0))):
            n = active[step]
            symbol = codes[start[:n] + step]
            at = state[:, :n]
            reached = np.where(self.only[at] == symbol, self.next[at], self.table[self.rows[at] + self.code[:, symbol]])
            ended = reached < 0
            phrases[:, :n] += ended
            state[:, :n] = np.where(ended, self.begin[:, symbol], reached)
        total = np.stack([np.bincount(text, p, minlength=len(lengths)) for p in phrases], axis=1)
        return total * self.bits / np.maximum(lengths, 1)[:, None]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The index of the cheapest language and how much cheaper it is than the next, from 0 to 1."""
        costs = self.costs(texts)
        ordered = np.sort(costs, axis=1)
        margin = 1 - ordered[:, 0] / np.maximum(ordered[:, 1], 1e-9) if costs.shape[1] > 1 else np.ones(len(costs))
        return costs.argmin(axis=1), np.clip(margin, 0, 1)


def sample_languages(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_chars: int = SAMPLE_CHARS) -> dict[str, str]:
    """Up to ``sample_chars`` characters of text for each value of ``lang``, from ``sample_docs`` documents drawn by hash.

    The documents are chosen from ids and labels alone; only their texts are
    read. Each gives an equal share, so that no long text fills the sample.
    """
    usable = labelled.where("lang is not null and text is not null").withColumn("key", F.xxhash64("doc_id"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    chosen = usable.select("lang", "key").withColumn("place", place).where(F.col("place") <= sample_docs)
    shares = chosen.groupBy("lang").agg(F.collect_set("key").alias("keys"), F.ceil(F.lit(sample_chars) / F.count("*")).cast("int").alias("share")) \
        .select("lang", F.explode("keys").alias("key"), "share")
    texts = usable.join(F.broadcast(shares), ["lang", "key"]).select("lang", "key", F.left("text", F.col("share")).alias("text")).collect()
    parts: dict[str, list[str]] = {}
    for row in sorted(texts):
        parts.setdefault(row.lang, []).append(row.text)
    return {lang: " ".join(held)[:sample_chars] for lang, held in parts.items()}


_PARSERS: dict[int, CrossParser] = {}


def predict_languages(docs: DataFrame, samples: dict[str, str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``lang_pred`` and ``score`` of every text, next to its id.

    ``score`` is the share of bits that the best language saves against the
    next, 1 if there is no other. Without a letter, without text or without
    samples, the language is ``und`` and the score 0. Texts are parsed whole;
    repeated rows get equal results; other columns are left aside.
    """
    key = hash(tuple(sorted(samples.items())))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if samples and key not in _PARSERS:
            _PARSERS.clear()
            _PARSERS[key] = CrossParser(samples)
        for part in text_slices(batches, 1):
            found, score = [UNKNOWN] * part.num_rows, np.zeros(part.num_rows)
            if samples:
                best, margin = _PARSERS[key].predict(part.column(1))
                known = part.column(2).to_numpy(zero_copy_only=False)
                found = [_PARSERS[key].languages[b] if k else UNKNOWN for b, k in zip(best, known)]
                score = np.where(known, margin, 0.0)
            yield pa.record_batch([part.column(0), pa.array(found, pa.string()), pa.array(score)], ["id", "lang_pred", "score"])

    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    wanted = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), has_letter.alias("has_letter"))
    result = StructType([wanted.schema["id"], StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return wanted.mapInArrow(predict, result).withColumnRenamed("id", id_col)


def held_out(doc_id: str = "doc_id"):
    """A third of all documents, by a checksum of the id, that the classifier never learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def known_language(docs: DataFrame) -> DataFrame:
    """The documents of ``docs`` that are written in some language; the rest holds no letter.

    A missing ``lang`` is filled with the predicted language, and stays NULL if
    there are no labelled documents to learn from.
    """
    written = docs.where(F.col("text").rlike(r"\p{L}"))
    samples = sample_languages(docs.where(~held_out()))
    if not samples:
        return written
    unlabelled = written.where("lang is null")
    predicted = predict_languages(unlabelled.withColumn("__doc", F.struct(*columns(docs))), samples, "__doc")
    filled = predicted.select(*[F.col("lang_pred").alias(c) if c == "lang" else F.col("__doc")[c].alias(c) for c in docs.columns])
    return written.where("lang is not null").unionByName(filled)


def document_languages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from labelled documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    predicted = predict_languages(docs, sample_languages(docs.where(~held_out())))
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
