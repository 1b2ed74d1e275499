"""Cells of the E8 lattice for vectors of eight numbers.

E8 holds the points whose coordinates are all whole or all half-way between,
with an even sum. It fills space with rounder cells than a grid does, so
vectors that lie close together share a cell more often.
"""

from __future__ import annotations

from itertools import combinations, product

import numpy as np


def shortest_steps() -> np.ndarray:
    """The 240 steps from a lattice point to its nearest neighbours."""
    whole = [[(i == a) * s + (i == b) * t for i in range(8)] for a, b in combinations(range(8), 2) for s, t in product((1, -1), repeat=2)]
    half = [x for x in product((0.5, -0.5), repeat=8) if sum(x) % 2 == 0]
    return np.array([*whole, *half])


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest point with whole coordinates and an even sum."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(x - near)[odd].argmax(axis=1)
    near[odd, worst] += np.where(x[odd, worst] >= near[odd, worst], 1, -1)
    return near


def nearest_cells(x: np.ndarray, probes: int) -> np.ndarray:
    """For each row the nearest lattice point and the ``probes`` nearest neighbours of that: n x (1 + probes) x 8."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    closer = ((x - half) ** 2).sum(axis=1) < ((x - whole) ** 2).sum(axis=1)
    home = np.where(closer[:, None], half, whole)
    if not probes:
        return home[:, None, :]
    steps = shortest_steps()
    towards = np.argpartition(-(x - home) @ steps.T, probes, axis=1)[:, :probes]
    return np.concatenate([home[:, None, :], home[:, None, :] + steps[towards]], axis=1)
