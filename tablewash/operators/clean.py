"""Row-local cleaning operators: each is one projection or filter.

All operators take and return a ``DataFrame`` and are meant to be chained with
``DataFrame.transform``. None of them shuffles; consecutive ones collapse into
a single projection under Catalyst and run in one generated-code stage.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions import text as T


def null_blanks(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Empty strings become NULL in ``cols``; no trimming, so a space stays."""
    return df.withColumns({c: T.null_blank(c) for c in cols})


def null_sentinels(df: DataFrame, cols: Iterable[str], value=0) -> DataFrame:
    """A sentinel such as id 0 becomes NULL."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit(value)) for c in cols})


def strip_nonprintable(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Control and format characters leave the text; an empty result becomes NULL."""
    return df.withColumns({c: T.strip_nonprintable(c) for c in cols})


def fill_constants(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """NULL becomes a per-column default."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def fill_when(df: DataFrame, col: str, value, cond: Column) -> DataFrame:
    """NULL becomes ``value`` only on rows where ``cond`` holds."""
    return df.withColumn(col, F.when(F.col(col).isNull() & cond, F.lit(value)).otherwise(F.col(col)))


def recode_values(df: DataFrame, col: str, mapping: Mapping[str, str],
                  insensitive: bool = True) -> DataFrame:
    """Whole-value replacement; with ``insensitive`` a match ignores case and accents."""
    c = F.col(col)
    key = T.fold(c) if insensitive else c
    expr = None
    for wrong, right in mapping.items():
        hit = key == (T.fold(F.lit(wrong)) if insensitive else F.lit(wrong))
        expr = F.when(hit, F.lit(right)) if expr is None else expr.when(hit, F.lit(right))
    return df if expr is None else df.withColumn(col, expr.otherwise(c))


def replace_error_tokens(df: DataFrame, col: str, tokens: Iterable[str], value: str,
                         insensitive: bool = True) -> DataFrame:
    """A whole-value spreadsheet error token such as ``#NAME?`` becomes ``value``."""
    c = F.col(col)
    key = F.lower(c) if insensitive else c
    toks = [t.lower() if insensitive else t for t in tokens]
    return df.withColumn(col, F.when(key.isin(toks), F.lit(value)).otherwise(c))


def replace_below(df: DataFrame, col: str, bound, value) -> DataFrame:
    """Values below ``bound`` become ``value``; the bound itself and NULL pass."""
    c = F.col(col)
    return df.withColumn(col, F.when(c < F.lit(bound), F.lit(value)).otherwise(c))


def clamp_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Hold values within ``lo..hi``; NULL passes (``least`` would turn it into ``hi``)."""
    c = F.col(col)
    return df.withColumn(col, F.when(c < F.lit(lo), F.lit(lo)).when(c > F.lit(hi), F.lit(hi)).otherwise(c))


def parse_currency(df: DataFrame, cols: Mapping[str, str]) -> DataFrame:
    """Money text to whole units; ``cols`` maps source column to the renamed result."""
    out = df.withColumns({new: T.parse_money(old) for old, new in cols.items()})
    drop = [old for old, new in cols.items() if old != new]
    return out.drop(*drop)


def fill_by_ratio(df: DataFrame, a: str, b: str, ratio: int = 5) -> DataFrame:
    """Missing ``a`` is ``ratio`` times ``b``; missing ``b`` is ``a / ratio`` rounded half up."""
    ca, cb = F.col(a), F.col(b)
    filled_a = F.coalesce(ca, (cb.cast("bigint") * F.lit(ratio)).try_cast(df.schema[a].dataType))
    filled_b = F.coalesce(cb, F.round(ca.cast("decimal(20,0)") / F.lit(ratio), 0).try_cast(df.schema[b].dataType))
    return df.withColumns({a: filled_a, b: filled_b})


def parse_dates(df: DataFrame, col: str) -> DataFrame:
    """``M/d/yyyy`` text that is a real date; other text becomes NULL."""
    return df.withColumn(col, T.parse_mdy_date(col))


def cap_year(df: DataFrame, col: str, year: int = 2022) -> DataFrame:
    """Dates after ``year`` move into it, keeping month and day; 29 Feb becomes 28 Feb."""
    c = F.col(col)
    moved = F.add_months(c, (F.lit(year) - F.year(c)) * 12)
    return df.withColumn(col, F.when(F.year(c) > F.lit(year), moved).otherwise(c))


def sanitize_text(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Make text safe for a comma-separated export, one character for one."""
    return df.withColumns({c: T.sanitize_for_csv(c) for c in cols})


def cast_schema(df: DataFrame, types: Mapping[str, str], strict: bool = False,
                lengths: Mapping[str, int] | None = None) -> DataFrame:
    """Narrow columns to their final types; with ``strict=False`` junk becomes NULL.

    ``lengths`` declares maximum text lengths (a cast to ``varchar(n)`` does not
    enforce them): longer values raise with ``strict``, else become NULL.
    """
    conv = {c: (F.col(c).cast(t) if strict else F.col(c).try_cast(t)) for c, t in types.items()}
    out = df.withColumns(conv)
    return enforce_lengths(out, lengths, strict) if lengths else out


def enforce_lengths(df: DataFrame, lengths: Mapping[str, int], strict: bool = False) -> DataFrame:
    """Text longer than its declared maximum raises (``strict``) or becomes NULL."""
    conv = {}
    for c, n in lengths.items():
        too_long = F.length(F.col(c)) > F.lit(n)
        bad = F.raise_error(F.concat(F.lit(f"value longer than {n} characters in {c}: "), F.col(c)))
        conv[c] = F.when(too_long, bad if strict else F.lit(None)).otherwise(F.col(c))
    return df.withColumns(conv)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.drop(*cols)


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Delete rows where ``cond`` is true; a NULL condition keeps the row."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


def drop_incomplete(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Delete rows lacking any of ``cols``."""
    return df.dropna(how="any", subset=list(cols))


def filter_slice(df: DataFrame, predicate: str | Column) -> DataFrame:
    """Select a subgroup with a predicate; NULL comparisons never match."""
    return df.filter(predicate)
