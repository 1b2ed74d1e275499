"""Quality rules for documents, with DataFrame functions only.

The main rule works across documents: menus, notices and other page furniture
repeat on many documents of one host. Normalised lines are hashed, the distinct
texts that hold a line are counted per host, and lines above the limit are
removed where they stand as furniture does, at the top and bottom of a text. Code,
recipes and verse have common lines all through, and stay whole. A document that
consists mostly of common lines, wherever they stand, is rejected, as is one that fails the rules on its own words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions.joins import join_totals
from tablewash.llm.textstats import columns, repeated_window_words, split_words
from tablewash.session import cut_lineage
from tablewash.sources.tables import read_table

LEAST_WORDS = 50
MOST_REPEATED = 0.5
LINE_TEXTS = 20
# So many separate runs of common lines inside a text show that they belong to it.
SCATTERED = 3
MOST_REMOVED = 0.7


def _lines(text: Column) -> Column:
    """Lines that hold a word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^ \t-\r]"))


def line_key(line: Column) -> Column:
    """The hash of a line without regard to case, digits and white space; NULL without a letter, as figures are no furniture."""
    return F.when(line.rlike(r"\p{L}"), F.xxhash64(F.lower(F.regexp_replace(line, r"[\s\d]+", ""))))


def text_measures(text: Column) -> Column:
    """Word, symbol and repetition counts of one text as a struct; NULL counts as empty."""
    filled, lines = F.coalesce(text, F.lit("")), _lines(text)
    return F.struct(
        F.length(F.regexp_replace(filled, r"[ \t-\r]+", "")).cast("bigint").alias("word_chars"),
        F.length(F.regexp_replace(filled, r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
        *[c for c in [F.transform(F.array(split_words(text)), lambda ws: F.struct(
            F.size(ws).cast("bigint").alias("n_words"), repeated_window_words(ws).alias("n_repeat_words")))[0].alias("words")]])


def removed_lines(docs: DataFrame, line_texts: int = LINE_TEXTS, text_col: str = "text",
                  host_col: str = "source") -> DataFrame:
    """What repeats in each text: ``host``, ``text_key``, ``places``, ``removed_chars`` and ``common_chars``.

    A line is common when over ``line_texts`` texts of the host hold it, however
    large the host is. ``places`` numbers the lines to remove, from 0: the common ones at the
    top and bottom of the text. A text with ``SCATTERED`` or more runs of them in between
    keeps them all. Copies of a text count once, so that being
    copied doesn't condemn a document. One text keeps the line, the one with
    the lowest hash, so no passage vanishes from the corpus. ``common_chars``
    counts every common line within one copy of the text, ``removed_chars`` those that go.
    """
    numbered = F.transform(F.split(F.coalesce(F.col(text_col), F.lit("")), "\n"), lambda x, i: F.struct(i.alias("line_no"), x.alias("line")))
    held = docs.select(F.col(host_col).alias("host"), F.xxhash64(text_col).alias("text_key"),
                       F.filter(numbered, lambda x: x["line"].rlike(r"\p{L}")).alias("lines")) \
        .select("host", "text_key", F.size("lines").alias("n_lines"), F.posexplode("lines").alias("place", "at")) \
        .select("host", "text_key", "n_lines", line_key(F.col("at.line")).alias("line"),
                F.struct("place", "at.line_no", F.length("at.line").alias("chars")).alias("at"))
    held = cut_lineage(held.groupBy("host", "text_key", "n_lines", "line").agg(F.collect_set("at").alias("found")), "lines_by_text")
    frequent = held.groupBy("host", "line").agg(F.count("*").alias("n"), F.min("text_key").alias("keeper")) \
        .where(F.col("n") > line_texts)
    common = join_totals(held, frequent.select("host", "line", "keeper"), ["host", "line"]).where("text_key <> keeper") \
        .groupBy("host", "text_key", "n_lines").agg(F.sort_array(F.flatten(F.collect_list("found"))).alias("found"))
    # In order, a place equals its rank from the top or the bottom unless a line that stays lies before or behind it.
    at_edge = lambda x, i: (x["place"] == i) | (F.col("n_lines") - x["place"] == F.size("found") - i)
    between = common.withColumn("between", F.filter("found", lambda x, i: ~at_edge(x, i))["place"])
    runs = F.size(F.filter("between", lambda p, i: (i == 0) | (F.get("between", i - 1) != p - 1)))
    chars = lambda found: F.aggregate(found, F.lit(0).cast("bigint"), lambda n, x: n + x["chars"])
    return between.withColumn("gone", F.when(runs < SCATTERED, F.filter("found", at_edge)).otherwise(F.array())) \
        .select("host", "text_key", F.col("gone.line_no").alias("places"), chars("gone").alias("removed_chars"), chars("found").alias("common_chars"))


def judge_documents(docs: DataFrame, least_words: int = LEAST_WORDS, most_repeated: float = MOST_REPEATED,
                    most_removed: float = MOST_REMOVED, line_texts: int = LINE_TEXTS,
                    clean: bool = False, id_col: str = "doc_id", text_col: str = "text",
                    host_col: str = "source") -> DataFrame:
    """Measures and verdict of every document.

    ``base_failed``: under ``least_words`` words, or over ``most_repeated`` of
    them in repeated three-word windows. ``kept``: the document passes that and
    at most ``most_removed`` of its characters stand in lines common to its host. With
    ``clean``, all columns of ``docs`` stay and ``clean_text`` holds the text
    without those lines; otherwise only the id comes along. NULL and empty
    texts fail for want of words; a NULL host is a host of its own; every row
    is judged, repeated ones alike.
    """
    removed = removed_lines(docs, line_texts, text_col, host_col)
    came = [F.struct(*columns(docs)).alias("doc")] if clean else []
    measured = docs.select(F.col(id_col).alias("doc_id"), *came, F.col(host_col).alias("host"),
                           F.xxhash64(text_col).alias("text_key"), F.length(text_col).alias("chars"),
                           text_measures(F.col(text_col)).alias("m"))
    judged = join_totals(measured, removed, ["host", "text_key"], "left")
    n, repeated = F.col("m.words.n_words"), F.col("m.words.n_repeat_words")
    failed = (n < least_words) | (repeated > most_repeated * n)
    common = F.coalesce("common_chars", F.lit(0))
    verdict = [n.alias("n_words"), "m.word_chars", "m.n_symbols", "m.n_dup_lines", repeated.alias("n_repeat_words"),
               failed.alias("base_failed"), (~failed & (common <= most_removed * F.col("chars"))).alias("kept"),
               F.coalesce("removed_chars", F.lit(0)).cast("bigint").alias("removed_chars")]
    if not clean:
        return judged.select("doc_id", *verdict)
    text = F.col("doc")[text_col]
    rest = F.array_join(F.filter(F.split(text, "\n"), lambda x, i: ~F.array_contains("places", i)), "\n")
    return judged.select("doc", *verdict, F.when(F.coalesce("removed_chars", F.lit(0)) == 0, text).otherwise(rest).alias("clean_text"))


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their removed lines; ``n_chars`` follows the text."""
    judged = judge_documents(docs, clean=True).where("kept")
    changed = {"text": F.col("clean_text"),
               "n_chars": F.when(F.col("removed_chars") > 0, F.length("clean_text")).otherwise(F.col("doc.n_chars"))}
    return judged.select(*[changed.get(c, F.col("doc")[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def quality_verdicts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return judge_documents(read_table(spark, tables_dir, "documents"))
