"""Find near copies among documents by MinHash, banding and exact confirmation.

Texts are compared by their sets of five-word shingles. SuperMinHash signatures
are cut into bands; texts that agree on a band share a bucket. No bucket is
expanded into all its pairs:

1. Texts with equal sets count as one from the start.
2. Each bucket's texts are compared with one of them, the hub: the text that
   shares most buckets with others, which is close to the middle of its group.
3. Where that leaves a bucket in several components, the texts outside the
   hub's component are compared with all others, in blocks of bounded size.

Every link is confirmed on the full sets, and linked texts are joined up into
components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions.joins import join_totals
from tablewash.llm.ragged import GOLDEN, mix, offsets, shingles, text_slices
from tablewash.llm.superminhash import band_keys, signatures, sums_by_set
from tablewash.operators.graph import connected_components
from tablewash.session import cut_lineage
from tablewash.sources.tables import read_table

WIDTH = 5
# 20 bands of 5 rows find a pair of similarity 0.85 with a probability of 0.99999; the size must be a prime.
SIGNATURE, ROWS = 101, 5
SIMILARITY = 85
BLOCK_SHINGLES = 1_000_000
MARKS = 1 << 20


def signed_documents(docs: DataFrame, id_col: str, text_col: str, width: int = WIDTH) -> DataFrame:
    """``id``, ``n`` (set size), ``s1`` and ``s2`` (the set's checksums) and ``bands`` of every text."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 1):
            elements, n = shingles(part.column(1), width)
            bands = band_keys(signatures(elements, n, SIGNATURE), ROWS)
            bands[n == 0] = 0
            sums = [sums_by_set(x, n).view(np.int64) for x in (elements, mix(elements ^ GOLDEN))]
            ends = pa.array(np.arange(len(n) + 1, dtype=np.int32) * bands.shape[1])
            yield pa.record_batch([part.column(0), pa.array(n), *map(pa.array, sums),
                                   pa.ListArray.from_arrays(ends, pa.array(bands.ravel().view(np.int64)))],
                                  ["id", "n", "s1", "s2", "bands"])

    return docs.select(F.col(id_col).cast("bigint").alias("id"), text_col) \
        .mapInArrow(sign, "id bigint, n bigint, s1 bigint, s2 bigint, bands array<bigint>")


def shingle_sets(texts: DataFrame, width: int = WIDTH) -> DataFrame:
    """``id`` and ``elements``, the distinct shingles' hashes, of each text."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 1):
            elements, n = shingles(part.column(1), width)
            yield pa.record_batch([part.column(0), pa.ListArray.from_arrays(
                pa.array(offsets(n).astype(np.int32)), pa.array(elements.view(np.int64)))], ["id", "elements"])

    return texts.mapInArrow(build, "id bigint, elements array<bigint>")


def _linked(shared: Column, n: Column, m: Column, similarity: int) -> Column:
    return 100 * shared >= similarity * (n + m - shared)


def _hub_pairs(members: DataFrame) -> DataFrame:
    """Each bucket's hub with ``key``: the member with the most company over all its buckets."""
    sizes = members.groupBy("key").agg(F.count("*").alias("size"))
    company = join_totals(members, sizes, ["key"]).groupBy("rep").agg(F.sum("size").alias("company"))
    return join_totals(members, company, ["rep"]).groupBy("key") \
        .agg(F.max(F.struct("company", "rep", "n")).alias("best")) \
        .select("key", F.col("best.rep").alias("hub"), F.col("best.n").alias("hub_n"))


def links_to_outsiders(similarity: int):
    """A function that links the ``query`` texts of a block with its other texts of different components."""
    def link(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        rep, component = block["rep"].to_numpy(), block["component"].to_numpy()
        query = block["query"].to_numpy(zero_copy_only=False)
        sets = block["elements"].combine_chunks()
        sets = sets.chunk(0) if isinstance(sets, pa.ChunkedArray) else sets
        flat, sizes = sets.flatten().to_numpy(), sets.value_lengths().to_numpy().astype(np.int64)
        bounds, homes = offsets(sizes), np.flatnonzero(~query)
        found: list[tuple[int, int]] = []
        if len(homes) and query.any():
            held = np.concatenate([flat[bounds[h]:bounds[h + 1]] for h in homes])
            universe, codes = np.unique(held, return_inverse=True)
            starts, marked = offsets(sizes[homes])[:-1], np.zeros(len(universe), np.int32)
            for q in np.flatnonzero(query):
                own = flat[bounds[q]:bounds[q + 1]]
                at = np.minimum(np.searchsorted(universe, own), len(universe) - 1)
                at = at[universe[at] == own]
                marked[at] = 1
                shared = np.add.reduceat(marked[codes], starts)
                marked[at] = 0
                near = (100 * shared >= similarity * (sizes[q] + sizes[homes] - shared)) & (component[homes] != component[q])
                _, once = np.unique(component[homes[near]], return_index=True)
                found += [(rep[q], other) for other in rep[homes[near]][once]]
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return link


def near_links(signed: DataFrame, docs: DataFrame, similarity: int, id_col: str, text_col: str,
               width: int = WIDTH) -> DataFrame:
    """Confirmed links ``a``, ``b`` that connect all near copies among the texts of ``signed`` (one per set)."""
    banded = signed.select(F.col("id").alias("rep"), "n", F.explode("bands").alias("key"))
    shared = banded.groupBy("key").agg(F.min("rep").alias("lo"), F.max("rep").alias("hi")).where("lo < hi").select("key")
    members = cut_lineage(join_totals(banded, shared, ["key"]), "bucket_members")
    hubs = cut_lineage(_hub_pairs(members), "bucket_hubs")

    wanted = members.select(F.col("rep").alias("id")).distinct()
    # At most ``MARKS`` rows are broadcast; they keep most other texts out of the shuffle of the join.
    mark = F.pmod(F.xxhash64("id"), F.lit(MARKS))
    marks = F.broadcast(wanted.select(mark.alias("mark")).distinct())
    likely = docs.select(F.col(id_col).cast("bigint").alias("id"), text_col).withColumn("mark", mark).join(marks, "mark", "left_semi")
    texts = join_totals(likely.drop("mark"), wanted, ["id"])
    sets = cut_lineage(shingle_sets(texts, width), "shingle_sets")
    one, other = (sets.select(F.col("id").alias(c), F.col("elements").alias(f"of_{c}")) for c in "ab")
    # Sets whose sizes differ too much can't be similar enough.
    fitting = (F.col("rep") != F.col("hub")) & (100 * F.least("n", "hub_n") >= similarity * F.greatest("n", "hub_n"))
    pairs = join_totals(members, hubs, ["key"]).where(fitting).select(F.col("rep").alias("a"), F.col("hub").alias("b")).distinct()
    common = F.size(F.array_intersect("of_a", "of_b"))
    close = cut_lineage(join_totals(join_totals(pairs, one, ["a"]), other, ["b"])
                        .where(_linked(common, F.size("of_a"), F.size("of_b"), similarity)).select("a", "b"), "hub_links")

    labels = connected_components(close)
    label = lambda c: labels.select(F.col("node").alias(c), F.col("component").alias(f"{c}_component"))
    placed = join_totals(join_totals(join_totals(members, hubs, ["key"]), label("rep"), ["rep"], "left"), label("hub"), ["hub"], "left") \
        .select("key", "rep", "n", F.coalesce("rep_component", "rep").alias("component"),
                F.coalesce("hub_component", "hub").alias("main")) \
        .withColumn("outside", F.col("component") != F.col("main"))
    weight = lambda rows: F.ceil(F.sum(rows) / F.lit(BLOCK_SHINGLES)).cast("int")
    split = placed.groupBy("key").agg(F.count("*").alias("size"), weight(F.col("n")).alias("blocks"),
                                      weight(F.when(F.col("outside"), F.col("n")).otherwise(0)).alias("groups")) \
        .where("size > 2 and groups > 0").drop("size")  # two texts have been compared already
    open_buckets = join_totals(placed, split, ["key"])
    mark, upto = F.xxhash64("rep"), lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    home = open_buckets.withColumn("grp", upto("groups")).withColumn("block", F.pmod(mark, "blocks").cast("int"))
    asked = open_buckets.where("outside").withColumn("block", upto("blocks")).withColumn("grp", F.pmod(mark, "groups").cast("int"))
    cells = home.withColumn("query", F.lit(False)).unionByName(asked.withColumn("query", F.lit(True))) \
        .select("key", "block", "grp", "query", "rep", "component")
    late = join_totals(cells, sets.withColumnRenamed("id", "rep"), ["rep"]).groupBy("key", "block", "grp") \
        .applyInArrow(links_to_outsiders(similarity), "a bigint, b bigint")
    return close.unionByName(late)


def near_copies(docs: DataFrame, similarity: int = SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``n_shingles``, ``component_id`` and ``kept`` for every document.

    Documents are linked if their shingle sets share at least ``similarity``
    per cent of their union. ``component_id`` is the least id that a document
    reaches over links, and the document with that id is kept. A text of fewer
    than five words has one shingle. NULL and empty texts have none and are
    kept. Rows with a NULL id are kept, too, without a component. Rows that
    repeat an id are one document in the graph; each row gets a result.
    """
    signed = cut_lineage(signed_documents(docs, id_col, text_col), "signatures")
    linkable = signed.where("n > 0 and id is not null")
    classes = linkable.groupBy("s1", "s2").agg(F.min("id").alias("rep"))
    rows = join_totals(signed.where("n > 0").select("id", "n", "s1", "s2"), classes, ["s1", "s2"], "left") \
        .unionByName(signed.where("n = 0").select("id", "n", "s1", "s2", F.col("id").alias("rep")))
    firsts = join_totals(linkable, classes, ["s1", "s2"]).where("id = rep").select("id", "n", "bands")
    labels = connected_components(near_links(firsts, docs, similarity, id_col, text_col))
    found = join_totals(rows, labels.withColumnRenamed("node", "rep"), ["rep"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "rep"))
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
                        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def without_near_copies(docs: DataFrame, similarity: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the least id, once.

    Where different texts share an id, it can't tell which of them has a copy
    elsewhere, so each of them stays.
    """
    text = F.xxhash64("text")
    shared = docs.where("doc_id is not null").groupBy("doc_id").agg(F.min(text).alias("low"), F.max(text).alias("high")).where("low <> high")
    kept = near_copies(docs, similarity).where("kept").select("doc_id").unionByName(shared.select("doc_id")).distinct()
    left = join_totals(docs, kept, ["doc_id"])
    return left.where("doc_id is not null").withColumn("__text", text).dropDuplicates(["doc_id", "__text"]).drop("__text") \
        .unionByName(left.where("doc_id is null"))


def near_document_groups_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_copies(read_table(spark, tables_dir, "documents"))
