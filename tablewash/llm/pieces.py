"""Token ids of whole texts, with each distinct word of a worker encoded once."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewash.llm.ragged import offsets, string_hashes, take, words

MOST_KNOWN = 2_000_000
END_ID = 1


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, which defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Memo:
    """Number arrays by text piece, computed once per distinct piece.

    Pieces are known by a 64-bit hash. Beyond ``MOST_KNOWN`` pieces the memo
    starts anew, which bounds its memory and changes no result.
    """

    def __init__(self, compute: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], kind: type):
        self.compute, self.kind = compute, kind
        self.clear()

    def clear(self) -> None:
        self.keys, self.rows = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.flat, self.starts, self.lengths = np.zeros(0, self.kind), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def find(self, pieces: pa.Array) -> np.ndarray:
        """The row of each of the distinct ``pieces`` in ``starts`` and ``lengths``."""
        hashed = string_hashes(pieces)
        if len(self.keys) + len(pieces) > MOST_KNOWN:
            self.clear()
        at = np.minimum(np.searchsorted(self.keys, hashed), max(len(self.keys) - 1, 0))
        new = np.ones(len(hashed), bool) if not len(self.keys) else self.keys[at] != hashed
        rows = np.zeros(len(hashed), np.int64)
        rows[~new] = self.rows[at[~new]] if len(self.keys) else 0
        if new.any():
            flat, lengths = self.compute(pieces.filter(pa.array(new)))
            rows[new] = len(self.lengths) + np.arange(len(lengths))
            self.starts = np.concatenate([self.starts, len(self.flat) + offsets(lengths)[:-1]])
            self.flat = np.concatenate([self.flat, flat.astype(self.kind)])
            self.lengths = np.concatenate([self.lengths, lengths])
            keys = np.concatenate([self.keys, hashed[new]])
            order = np.argsort(keys, kind="stable")
            self.keys, self.rows = keys[order], np.concatenate([self.rows, rows[new].astype(np.int32)])[order]
        return rows


class WordEncoder:
    """Token ids as the tokenizers library gives them for whole texts.

    For vocabularies that drop white space and split words at it, so that the
    words of a text can be encoded on their own.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks share the machine already
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        normal = self.tokenizer.normalizer
        self.lowers = normal is not None and normal.normalize_str("Az") == "az"
        self.memo = Memo(self._encode, np.uint32)

    def _encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Words of plain letters pass normalising and splitting unchanged but for case, so only the model sees them.
        strings, merge = pieces.to_pylist(), self.tokenizer.model.tokenize
        plain = [s.isascii() and s.isalpha() for s in strings]
        rest = iter(self.tokenizer.encode_batch_fast([s for s, p in zip(strings, plain) if not p], add_special_tokens=False))
        ids = [[t.id for t in merge(s.lower() if self.lowers else s)] if p else next(rest).ids for s, p in zip(strings, plain)]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter((i for word in ids for i in word), np.uint32, int(lengths.sum())), lengths

    def encode(self, texts: pa.Array, end_id: int | None = END_ID) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end and how many each has; ``end_id`` closes each text. NULL counts as empty."""
        # A comma or full stop after a word is a piece of its own anyway; apart, words repeat more often.
        spaced = pc.replace_substring_regex(pc.fill_null(texts, ""), r"([A-Za-z])([,.])(\s|$)", r"\1 \2\3")
        flat, n_words = words(spaced)
        coded = flat.dictionary_encode()
        rows = self.memo.find(coded.dictionary)[coded.indices.to_numpy()]
        starts, lengths = self.memo.starts[rows], self.memo.lengths[rows]
        known = self.memo.flat
        if end_id is not None:  # a last piece for each text, read from behind the known ids
            close = np.cumsum(n_words)
            starts, lengths = np.insert(starts, close, len(known)), np.insert(lengths, close, 1)
            known, n_words = np.append(known, np.uint32(end_id)), n_words + 1
        bounds = offsets(n_words)
        upto = offsets(lengths)
        return take(known, starts, lengths), upto[bounds[1:]] - upto[bounds[:-1]]


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a vocabulary file, kept between tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]
