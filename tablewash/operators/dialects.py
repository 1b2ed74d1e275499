"""Find the dialect of CSV texts: separator, quote, escape and line end.

Every combination of separator, quote and way to escape is tried on every text.
Under the right one, the quoted fields can be taken out whole, all records have
as many fields as the header, and no field begins or ends with a lone quote.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS, QUOTES = (",", ";", "\t", "|"), ('"', "'")


def _candidates(separators: Sequence[str], quotes: Sequence[str]) -> Column:
    """All dialects to try, each with the patterns of its quoted fields, of those without an escape, and of lone quotes."""
    found = []
    for separator in separators:
        start, end = rf"(?<![^{re.escape(separator)}\r\n])", rf"(?![^{re.escape(separator)}\r\n])"
        lone = rf"{start}[{''.join(quotes)}]|[{''.join(quotes)}]{end}"
        for q in quotes:
            for escape, plain, escaped in ((q, f"[^{q}]", q + q), ("\\", rf"[^{q}\\]", rf"\\[{q}\\]")):
                found.append(F.struct(
                    F.lit(separator).alias("separator"), F.lit(q).alias("quote"), F.lit(escape).alias("escape"), F.lit(-len(found)).alias("order"),
                    F.lit(f"{start}{q}(?:{plain}++|{escaped})*+{q}{end}").alias("quoted"),
                    F.lit(f"{start}{q}{plain}*+{q}{end}").alias("unescaped"), F.lit(lone).alias("lone")))
    return F.array(*found)


def detect_dialects(texts: DataFrame, keys: Sequence[str], text_col: str = "text", separators: Sequence[str] = SEPARATORS,
                    quotes: Sequence[str] = QUOTES) -> DataFrame:
    """``separator``, ``quote``, ``escape`` and ``line_end`` (LF, CRLF or CR) of each text, next to its ``keys``.

    ``quote`` is NULL if no field is quoted, and ``escape`` if none is written.
    A text without any separator gets the first one. NULL and empty texts have
    no dialect: all four are NULL. Of rows that repeat their keys, one counts.
    """
    filled = F.nullif(F.col(text_col), F.lit(""))
    tried = texts.select(*keys, filled.alias("text"), F.explode(_candidates(separators, quotes)).alias("d")) \
        .withColumn("bare", F.regexp_replace("text", F.col("d.quoted"), F.lit("\1")))
    line_end = F.when(F.contains("bare", F.lit("\r\n")), "\r\n").when(F.contains("bare", F.lit("\n")), "\n") \
        .when(F.contains("bare", F.lit("\r")), "\r").when(F.col("bare").isNotNull(), "\n")
    split = tried.withColumn("line_end", line_end).withColumn("escaped", F.col("bare") != F.regexp_replace("text", F.col("d.unescaped"), F.lit("\1"))) \
        .withColumn("separators", F.transform(F.filter(F.split("bare", F.col("line_end")), lambda r: r != ""),
                                              lambda r: F.length(r) - F.length(F.replace(r, F.col("d.separator"), F.lit("")))))
    first, records = F.get("separators", F.lit(0)), F.size("separators")
    even = F.size(F.filter("separators", lambda n: n == F.get("separators", F.lit(0)))) / records
    score = even * first / (first + 1) - F.regexp_count("bare", F.col("d.lone")) / records
    # A doubled backslash inside quotes reads as text either way; it is taken as an escape.
    place = F.struct(F.coalesce(score, F.lit(-1.0)), F.col("escaped") & (F.col("d.escape") == "\\"), "d.order")
    quoted = F.col("bare") != F.col("text")
    dialect = F.struct(F.when(F.col("text").isNotNull(), F.col("d.separator")).alias("separator"), F.when(quoted, F.col("d.quote")).alias("quote"),
                       F.when(F.col("escaped"), F.col("d.escape")).alias("escape"),
                       F.replace(F.replace("line_end", F.lit("\r"), F.lit("CR")), F.lit("\n"), F.lit("LF")).alias("line_end"))
    # Judged before they are grouped, since grouping sorts its rows: these no longer hold the texts.
    judged = split.select(*keys, dialect.alias("__dialect"), place.alias("__place"))
    return judged.groupBy(*keys).agg(F.max_by("__dialect", "__place").alias("found")).select(*keys, "found.*")
