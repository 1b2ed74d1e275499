"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.functions.joins import join_totals
from tablewash.session import cut_lineage


def _stars(edges: DataFrame) -> DataFrame:
    """One round: every node's larger, then smaller neighbours are linked to its least neighbour instead.

    ``edges`` and the result have ``u`` > ``v``. Components stay the same, and
    paths shrink to about half each round.
    """
    around = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = around.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    larger = join_totals(around.where("v > u"), least, ["u"]).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
    smaller = join_totals(larger, lowest, ["u"]).where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return smaller.unionByName(lowest.withColumnRenamed("m", "v")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The least node that each node can reach over ``links`` (``a``, ``b``), as ``node`` and ``component``.

    Nodes that are the least of their component, or have no link, get no row.
    Links and labels stay in tables of the cluster; each round writes one, so
    that a lost executor costs a round at most.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    before = None
    while True:
        edges = cut_lineage(edges, "component_links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        edges, before = _stars(edges), now
