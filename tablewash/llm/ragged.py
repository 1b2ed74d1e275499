"""Ragged arrays of words and shingles for work on Arrow batches of texts.

A ragged array is a flat array with the length of each text's part, so that
numpy works on all texts of a batch at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
SLICE_BYTES = 1 << 20
HASH_BLOCK = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(lengths: np.ndarray) -> np.ndarray:
    """For each flat position, the index of the text that it belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def take(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The parts ``flat[start : start + length]`` end to end."""
    first = np.repeat(starts - offsets(lengths)[:-1], lengths)
    return flat[first + np.arange(len(first))]


def text_slices(batches: Iterable[pa.RecordBatch], column: int,
                most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows whose texts take about ``most_bytes``; a longer text stands alone."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False),
                         dtype=np.int64)
        row = 0
        while row < len(ends):
            done = ends[row - 1] if row else 0
            last = max(row + 1, int(np.searchsorted(ends, done + most_bytes, "right")))
            yield batch.slice(row, last - row)
            row = last


def words(texts: pa.Array, lower: bool = False) -> tuple[pa.Array, np.ndarray]:
    """Words between ASCII white space and the number of words of each text; NULL has none."""
    texts = pc.ascii_trim_whitespace(pc.fill_null(texts, ""))
    if lower:
        texts = pc.ascii_lower(texts)
    split = pc.ascii_split_whitespace(texts)
    lengths = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    lengths[pc.equal(texts, "").to_numpy(zero_copy_only=False)] = 0
    flat = split.flatten()
    return flat.filter(pc.not_equal(flat, "")), lengths


def _powers(base: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(HASH_BLOCK, base, np.uint64), dtype=np.uint64)])


BASE = 0xD1342543DE82EF95
POWERS, INVERSES = _powers(BASE), _powers(pow(BASE, -1, 1 << 64))
BYTE_WEIGHTS = mix(np.arange(1, 257, dtype=np.uint64) * GOLDEN)


def string_hashes(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string's bytes, the same in every batch and process."""
    _, ends, data = strings.buffers()
    kind = np.int64 if pa.types.is_large_string(strings.type) else np.int32
    bounds = np.frombuffer(ends, kind)[strings.offset:strings.offset + len(strings) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    hashed, row = np.zeros(len(strings), np.uint64), 0
    while row < len(strings):
        last = int(np.searchsorted(bounds, bounds[row] + HASH_BLOCK, "right")) - 1
        if last <= row:  # a string longer than a block: its blocks' hashes, chained
            value = np.uint64(0)
            for at in range(bounds[row], bounds[row + 1], HASH_BLOCK):
                part = raw[at:min(at + HASH_BLOCK, bounds[row + 1])]
                value = mix(np.array([value], np.uint64) + (BYTE_WEIGHTS[part] * POWERS[:len(part)]).sum(dtype=np.uint64))[0]
            hashed[row], row = value, row + 1
            continue
        part, near = raw[bounds[row]:bounds[last]], bounds[row:last + 1] - bounds[row]
        running = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_WEIGHTS[part] * POWERS[:len(part)], dtype=np.uint64)])
        hashed[row:last] = (running[near[1:]] - running[near[:-1]]) * INVERSES[near[:-1]]
        row = last
    return mix(hashed + np.diff(bounds).astype(np.uint64))


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``width``-word shingles, sorted within each text, and their number.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none. Letters A to Z count as lower case.
    """
    flat, n_words = words(texts, lower=True)
    hashed = string_hashes(flat)
    starts = offsets(n_words)[:-1]
    n = np.where(n_words >= width, n_words - width + 1, np.minimum(n_words, 1))
    owner = owners(n)
    first = np.arange(len(owner)) - offsets(n)[:-1][owner] + starts[owner]
    total = mix(np.minimum(n_words, width).astype(np.uint64))[owner]
    short = n_words[owner] < width
    padded = np.concatenate([hashed, np.zeros(width, np.uint64)])
    for k in range(width):
        part = padded[first + k] * POWERS[k + 1]
        if short.any():
            part[short & (k >= n_words[owner])] = 0
        total += part
    total = mix(total)
    bounds = offsets(n)
    if len(n) > 1 and len(total) < 50 * len(n):
        total = total[np.lexsort((total, owner))]
    else:
        for row in range(len(n)):
            total[bounds[row]:bounds[row + 1]].sort()
    new = np.ones(len(total), bool)
    new[1:] = (total[1:] != total[:-1]) | (owner[1:] != owner[:-1])
    return total[new], np.bincount(owner[new], minlength=len(n)).astype(np.int64)
