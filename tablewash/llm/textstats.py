"""Counts of words and lines as column expressions; NULL text counts as empty."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\u000b\f\r"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often the expression refers to it."""
    return F.transform(F.array(value), use)[0]


def columns(docs: DataFrame) -> list[Column]:
    """All columns of ``docs``, whatever characters their names hold."""
    return [F.col(f"`{c.replace('`', '``')}`") for c in docs.columns]


def split_words(text: Column) -> Column:
    """The runs of characters other than ASCII white space."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return F.filter(F.split(trimmed, r"[ \t-\r]+"), lambda w: w != "")


def n_words(text: Column) -> Column:
    return F.size(split_words(text)).cast("bigint")


def repeated_window_words(words: Column, width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that occurs twice or more in ``words``.

    Each window becomes one number, its hash above and its position below, so
    that equal windows are neighbours once the numbers are sorted.
    """
    def windows(ws: Column) -> Column:
        bits = F.ceil(F.log2(F.size(ws) + 1.0)).cast("int")

        def packed(b: Column) -> Column:
            hashed = F.transform(F.slice(ws, 1, F.greatest(F.size(ws) - width + 1, F.lit(0))), lambda w, i: F.xxhash64(
                w, *[F.get(ws, i + k) for k in range(1, width)]).bitwiseAND(F.negate(F.call_function("shiftleft", F.lit(1).cast("bigint"), b))).bitwiseOR(i.cast("bigint")))
            return let(F.sort_array(hashed), lambda s: positions(s, b))
        return let(bits, packed)

    def positions(ordered: Column, b: Column) -> Column:
        high = lambda x: F.call_function("shiftright", x, b)
        twice = F.filter(ordered, lambda x, i: (high(x) == high(F.get(ordered, i + 1)))
                         | (high(x) == high(F.when(i > 0, F.get(ordered, i - 1)))))
        low = F.call_function("shiftleft", F.lit(1).cast("bigint"), b) - 1
        starts = F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(low)))
        none = F.struct(F.lit(-width).cast("bigint").alias("last"), F.lit(0).cast("bigint").alias("n"))
        return F.aggregate(starts, none, lambda a, p: F.struct(
            p.alias("last"), (a["n"] + F.least(F.lit(width).cast("bigint"), p - a["last"])).alias("n")), lambda a: a["n"])

    return let(words, windows)
