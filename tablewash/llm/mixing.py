"""Mix sources to target weights by systematic sampling, with DataFrame functions only.

Each source gets a target number of words. A document of the source is then
expected in ``target / source size`` copies; these expectations are summed up
along the source, one random offset is added, and a document is taken once for
every integer that its part of the sum crosses. Documents are laid out by size,
so a source's taken words stay close to its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewash.functions.joins import join_totals
from tablewash.functions.scan import BLOCK, running_total
from tablewash.llm.textstats import columns, n_words
from tablewash.session import cut_lineage
from tablewash.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
SUB_BLOCKS = 64
DRAWS = 16


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES,
                   source_col: str = "source") -> DataFrame:
    """``source_size`` and ``target`` of every source of ``sized``, which has the column ``size``.

    Sources in code point order, NULL last, take the weights in turn. Targets
    share the size of all sources by weight. None exceeds ``most_copies`` times
    its source; what is cut off goes to the others by weight. The level that
    every other source gets per unit of weight is the highest that results when
    sources are cut off in the order of their limits per weight.
    """
    order = Window.orderBy(F.col(source_col).asc_nulls_last())
    listed = F.array(*[F.lit(float(w)) for w in weights])
    sources = sized.groupBy(source_col).agg(F.sum("size").alias("source_size")) \
        .withColumn("__w", F.get(listed, (F.row_number().over(order) - 1) % len(weights))) \
        .withColumn("__cap", F.lit(float(most_copies)) * F.col("source_size"))
    everything = Window.partitionBy()
    earlier = Window.orderBy(F.col("__cap") / F.col("__w"), F.col(source_col)).rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - so_far("__cap")) / (F.sum("__w").over(everything) - so_far("__w"))
    return sources.withColumn("__level", level).select(
        source_col, "source_size",
        F.least("__cap", F.max("__level").over(everything) * F.col("__w")).alias("target"))


def _offset(seed: int, source: Column, draw: Column | int = 0) -> Column:
    """A random number from 0 up to 1 for each source and draw, the same in every run with ``seed``."""
    return F.pmod(F.xxhash64(F.lit(seed), source, draw if isinstance(draw, Column) else F.lit(draw)), F.lit(1 << 30)) / F.lit(float(1 << 30))


def mix_sources(sized: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES,
                seed: int = 17, draws: int = DRAWS, id_col: str = "doc_id", source_col: str = "source",
                lang_col: str | None = None) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to documents with an id, a source and a ``size``.

    ``copies`` is how often the mix takes the document: the whole number below
    or above ``target / source_size``. Of ``draws`` random offsets, each source
    uses the one that brings its taken words closest to the target; this
    matters for sources of few documents. Documents of size 0 are sampled like
    any other. NULL sources form one source; rows that repeat an id are
    sampled each on their own. An empty table gives an empty result.
    With ``lang_col``, documents are laid out by language first, so that each
    language keeps its share of the source's documents.
    """
    targets = source_targets(sized, weights, most_copies, source_col)
    mark = F.xxhash64(id_col)
    block = F.floor(8 * F.log2(F.col("size") + 1.0)) * SUB_BLOCKS + F.pmod(mark, F.lit(SUB_BLOCKS))
    placed = sized.withColumn(BLOCK, F.struct(F.col(lang_col).alias("lang"), block.alias("block")) if lang_col else block) \
        .withColumn("__place", F.struct(F.col("size"), mark, F.col(id_col)))
    ranked = running_total(placed, [source_col], "__place", "__rank").drop("__place")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    ranked = cut_lineage(join_totals(ranked, targets, [source_col], "left").withColumn("__rate", rate), "ranked_documents")
    rank, source = F.col("__rank"), F.col(source_col)

    def copies(offset: Column) -> Column:
        return (F.floor(offset + rank * F.col("__rate")) - F.floor(offset + (rank - 1) * F.col("__rate"))).cast("int")

    missed = [F.abs(F.sum(copies(_offset(seed, source, k)) * F.col("size")) - F.max("target")) for k in range(draws)]
    best = ranked.groupBy(source_col).agg(F.array(*missed).alias("__missed")) \
        .select(source_col, (F.array_position("__missed", F.array_min("__missed")) - 1).cast("int").alias("__draw"))
    return join_totals(ranked, best, [source_col], "left") \
        .withColumn("copies", copies(_offset(seed, source, F.col("__draw")))).drop("__rank", "__rate", "__draw")


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES,
                  seed: int = 17) -> DataFrame:
    """The documents of the mix: every row of ``docs`` as often as it is taken; languages keep their share of each source."""
    sized = cut_lineage(docs.select("doc_id", "source", "lang", n_words(F.col("text")).alias("size")), "document_sizes")
    taken = mix_sources(sized, weights, most_copies, seed, lang_col="lang").groupBy("doc_id").agg(
        F.sum("copies").alias("__copies"), F.count("*").alias("__rows"))
    share = F.ceil(F.col("__copies") / F.col("__rows")).cast("int")
    return join_totals(docs, taken, ["doc_id"]).where("__copies > 0") \
        .withColumn("__copy", F.explode(F.sequence(F.lit(1), share))).select(*columns(docs))


def source_mix_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many words of it a mix of all sources takes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", n_words(F.col("text")).alias("size"))
    mixed = mix_sources(cut_lineage(docs, "document_sizes"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
