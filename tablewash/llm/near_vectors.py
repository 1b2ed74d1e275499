"""Find near copies among embedding vectors by lattice hashing.

Several random projections bring each vector down to eight numbers, whose
nearest E8 lattice point is its cell. Every vector visits its own cell and the
nearest neighbouring cells of each projection; vectors that meet in a cell are
compared by exact cosine. Equal vectors are compared once, as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions.joins import join_totals
from tablewash.llm.lattice import nearest_cells
from tablewash.llm.ragged import GOLDEN, mix
from tablewash.operators.graph import connected_components
from tablewash.session import cut_lineage
from tablewash.sources.tables import read_table

COSINE = 0.9
# With these, pairs with cosine 0.9 meet with a probability of 0.96, those above 0.95 almost always.
PROJECTIONS, PROBES, SCALE = 6, 2, 6.0
CELL_BLOCK = 2000
ROWS_PER_GROUP = 20_000


def cell_keys(vectors: np.ndarray, projections: int, probes: int, scale: float, seed: int) -> np.ndarray:
    """Keys of all cells that each unit vector visits; a key also tells the projection and the vectors' length."""
    keys, dim = [], vectors.shape[1]
    for k in range(projections):
        normal = np.random.default_rng([seed, dim, k]).standard_normal((dim, 8))
        basis = np.linalg.qr(normal)[0] if dim >= 8 else normal / np.sqrt(dim)
        cells = (2 * nearest_cells(vectors @ basis * scale, probes)).astype(np.int64).view(np.uint64)
        key = np.full(cells.shape[:2], (dim * 1000 + k + 1) * int(GOLDEN) % (1 << 64), np.uint64)
        for axis in range(8):
            key = mix(key + cells[:, :, axis])
        keys.append(key)
    return np.concatenate(keys, axis=1).view(np.int64)


def visited_cells(vectors: DataFrame, projections: int, probes: int, scale: float, seed: int) -> DataFrame:
    """Add ``cells``, the keys of the cells that each row's ``vector`` visits."""
    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            sizes = lists.value_lengths().to_numpy()
            for dim in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == dim))
                x = rows.column(2).flatten().to_numpy().reshape(-1, dim).astype(np.float64)
                keys = cell_keys(x / np.linalg.norm(x, axis=1)[:, None], projections, probes, scale, seed)
                ends = pa.array(np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1])
                yield pa.record_batch([*rows.columns, pa.ListArray.from_arrays(ends, pa.array(keys.ravel()))],
                                      ["rep", "copies", "vector", "cells"])

    return vectors.select("rep", "copies", "vector").mapInArrow(
        visit, "rep bigint, copies bigint, vector array<double>, cells array<bigint>")


def _components(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric truth matrix, the least row that it reaches."""
    label, size = np.arange(len(near)), len(near)
    while True:
        lower = np.minimum(label, np.where(near, label[None, :], size).min(axis=1))
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def links_in_cells(cosine: float):
    """A function that compares the vectors of each cell block: how many each links to, and one of its component."""
    def compare(table: pa.Table) -> pa.Table:
        cell, rep, copies, side = (table[c].to_numpy() for c in ("cell", "rep", "copies", "side"))
        part = table["part"].to_numpy()
        vectors, cells = (table[c].combine_chunks() for c in ("vector", "cells"))
        vectors, cells = (x.chunk(0) if isinstance(x, pa.ChunkedArray) else x for x in (vectors, cells))
        begin = vectors.offsets.to_numpy()
        flat, visits = vectors.values.to_numpy(), cells.flatten().to_numpy().reshape(len(cell), -1)
        order = np.lexsort((rep, part, cell))
        runs = np.flatnonzero(np.diff(cell[order], prepend=cell[order[0]] ^ 1) | np.diff(part[order], prepend=-1))
        out: list[list[np.ndarray]] = [[], [], []]
        for a, b in zip(runs, np.append(runs[1:], len(order))):
            rows = order[a:b]
            rows = rows[np.diff(rep[rows], prepend=rep[rows[0]] ^ 1) != 0]
            if len(rows) < 2:
                continue
            x = np.stack([flat[begin[r]:begin[r + 1]] for r in rows])
            x /= np.linalg.norm(x, axis=1)[:, None]
            near = x @ x.T >= cosine
            np.fill_diagonal(near, False)
            i, j = np.nonzero(near)
            if not len(i):
                continue
            if (side[rows] != side[rows[0]]).any():  # two blocks of one cell: each block's own pairs have their own task
                near[side[rows][:, None] == side[rows][None, :]] = False
                i, j = np.nonzero(near)
            # Count a pair only in the least of the cells that both visit.
            least = np.full(len(i), np.iinfo(np.int64).max)
            for k in range(visits.shape[1]):
                own = visits[rows[i], k]
                least = np.minimum(least, np.where((visits[rows[j]] == own[:, None]).any(axis=1), own, least))
            first = least == cell[rows[0]]
            label = _components(near)
            out[0].append(rep[rows])
            out[1].append(np.bincount(i[first], copies[rows[j[first]]], minlength=len(rows)).astype(np.int64))
            out[2].append(rep[rows[label]])
        return pa.table({name: pa.array(np.concatenate(x) if x else np.zeros(0, np.int64))
                         for name, x in zip(("rep", "links", "linked"), out)})
    return compare


def near_vectors(vectors: DataFrame, cosine: float = COSINE, projections: int = PROJECTIONS, probes: int = PROBES,
                 scale: float = SCALE, seed: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``n_links``, ``component_id`` and ``kept`` for every vector.

    Vectors are linked if they meet in a cell and their cosine, in double
    precision, is at least ``cosine``. ``n_links`` counts the other vectors
    linked directly, equal ones included; ``component_id`` is the least id that
    links reach, and the vector with that id is kept. Vectors that are NULL,
    empty or all zero, or hold a NULL or a number that isn't finite, link with
    nothing; vectors link with others of the same length only. Rows with a
    NULL id are kept without a component.
    """
    x = F.col("vector")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    sound = F.coalesce(F.col("id").isNotNull() & ~bad & F.exists(x, lambda v: v != 0), F.lit(False))
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")) \
        .withColumn("sound", sound).withColumn("h1", F.xxhash64("vector")).withColumn("h2", F.xxhash64(F.lit(1), "vector"))
    usable = rows.where("sound")
    classes = cut_lineage(usable.groupBy("h1", "h2").agg(F.min("id").alias("rep"), F.count("*").alias("copies")), "equal_vectors")
    firsts = join_totals(usable, classes, ["h1", "h2"]).where("id = rep")
    placed = cut_lineage(visited_cells(firsts, projections, probes, scale, seed), "visited_cells")

    visits = placed.withColumn("cell", F.explode("cells"))
    crowded = placed.select(F.explode("cells").alias("cell")).groupBy("cell").agg(F.count("*").alias("n")) \
        .where(F.col("n") > CELL_BLOCK).withColumn("blocks", F.ceil(F.col("n") / CELL_BLOCK).cast("int")).drop("n")
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = join_totals(visits, crowded, ["cell"], "left").withColumn("side", F.pmod(F.xxhash64("rep"), blocks)) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))) \
        .withColumn("part", F.least("side", "other") * blocks + F.greatest("side", "other"))
    groups = max(1, placed.count() * projections * (1 + probes) // ROWS_PER_GROUP)
    found = cut_lineage(dealt.withColumn("grp", F.pmod(F.xxhash64("cell", "part"), F.lit(groups)))
                        .select("grp", "cell", "part", "side", "rep", "copies", "vector", "cells")
                        .groupBy("grp").applyInArrow(links_in_cells(cosine), "rep bigint, links bigint, linked bigint"), "cell_links")

    counts = found.groupBy("rep").agg(F.sum("links").alias("links"))
    labels = connected_components(found.select(F.col("rep").alias("a"), F.col("linked").alias("b")))
    result = join_totals(classes, counts, ["rep"], "left")
    result = join_totals(result, labels.withColumnRenamed("node", "rep"), ["rep"], "left")
    all_rows = join_totals(rows.withColumn("h1", F.when(F.col("sound"), F.col("h1"))).drop("vector"), result, ["h1", "h2"], "left")
    component = F.coalesce("component", "rep", "id")
    n_links = F.coalesce(F.col("links"), F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
    return all_rows.select(F.col("id").alias(id_col), n_links.alias("n_links"), component.alias("component_id"),
                           F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def near_vector_groups_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of near copies of every embedding."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))
