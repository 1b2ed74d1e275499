"""SuperMinHash signatures of sets, for all sets of a batch at once.

Every element visits the signature's components in an order of its own and
offers its step number plus a random fraction; a component keeps the least
offer. The steps of one element hit each component once, which correlates the
components and lowers the variance of the estimate against independent hash
functions. All elements take their steps together, and a set stops as soon as
no later step can lower any of its components: large sets need one or two.
"""

from __future__ import annotations

import numpy as np

from tablewash.llm.ragged import GOLDEN, mix, offsets, owners

FRACTION_BITS = 24


def signatures(elements: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """One row of ``size`` (a prime) 32-bit components per set; equal components estimate the Jaccard similarity.

    ``elements`` holds the sets' 64-bit element hashes end to end, ``lengths``
    their sizes. An element's order is a random line through the integers
    modulo ``size``, so that it needs no stored permutation. Empty sets keep
    the largest value in every component.
    """
    signature = np.full(len(lengths) * size, np.iinfo(np.uint32).max, np.uint32)
    owner = owners(lengths)
    at = (mix(elements + GOLDEN) % np.uint64(size)).astype(np.int64)
    stride = 1 + (mix(elements ^ GOLDEN) % np.uint64(size - 1)).astype(np.int64)
    seed = elements
    for step in range(size):
        if not len(seed):
            break
        fraction = (mix(seed + np.uint64((step + 2) * int(GOLDEN) % (1 << 64))) >> np.uint64(64 - FRACTION_BITS)).astype(np.uint32)
        np.minimum.at(signature, owner * size + at, np.uint32(step << FRACTION_BITS) | fraction)
        worst = signature.reshape(-1, size).max(axis=1) if len(lengths) else signature
        active = (worst >= np.uint32((step + 1) << FRACTION_BITS))[owner]
        owner, seed, at, stride = owner[active], seed[active], at[active], stride[active]
        at = (at + stride) % size
    return signature.reshape(-1, size)


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """A 64-bit key for each band of ``rows`` components; equal keys mean an equal band."""
    bands = signature.shape[1] // rows
    keys = np.repeat(np.arange(1, bands + 1, dtype=np.uint64)[None, :] * GOLDEN, len(signature), axis=0)
    parts = signature[:, : bands * rows].reshape(len(signature), bands, rows).astype(np.uint64)
    for k in range(rows):
        keys = mix(keys + parts[:, :, k])
    return keys


def sums_by_set(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each set's values modulo 2**64; 0 for an empty set."""
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    bounds = offsets(lengths)
    return running[bounds[1:]] - running[bounds[:-1]]
