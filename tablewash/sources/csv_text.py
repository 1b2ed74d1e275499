"""Parse CSV files held as text lines into records, distributed by line.

Input rows are ``(file_path, line_no, line)``: one physical line of a file,
without its line feed, each once. A record may span lines when a quoted field
holds a newline, so whether a line starts a record depends on all lines before
it. Each line is therefore read twice, as if it began outside and inside a
quoted field, and says where it ends in either case. These two answers are
chained inside blocks of lines, and then from block to block, so that a file
holding a third of all lines still spreads over many tasks. Lines are then
grouped per record and split into fields with one regular expression.

Dialect: comma separator; a field starting with a double quote runs to the
closing quote, ``""`` inside it is one quote, and it may hold commas and
newlines; a quote further on in a field is plain text; one CR at the end of a
record is dropped; an empty field is NULL. A quoted field that is never closed
runs to the end of its file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.functions.scan import DEFAULT_BLOCK

# Possessive quantifiers keep long quoted text from recursing.
QUOTED = r'"(?:[^"]++|"")*+'
# One field per match, each preceded by the separator (a comma is prepended to the record).
FIELD_PATTERN = rf',({QUOTED}(?:"[^,]*+|\z)|[^,]*+)'
# A line, begun outside quotes, whose last field opens a quote and does not close it.
OPEN_PATTERN = rf'^(?:(?:{QUOTED}"[^,]*+|(?!")[^,]*+),)*+{QUOTED}\z'


def unquote(field: Column) -> Column:
    """A matched field without its surrounding quotes, doubled quotes made single."""
    inner = F.replace(F.regexp_extract(field, f"^({QUOTED})", 1).substr(F.lit(2), F.length(field)), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), F.concat(inner, F.regexp_replace(field, f'^{QUOTED}"?', ""))).otherwise(field)


def split_fields(text: Column, empty_as_null: bool = True) -> Column:
    """The fields of one record as an array of text."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, lambda f: F.nullif(unquote(f), F.lit("")) if empty_as_null else unquote(f))


def drop_trailing_cr(text: Column) -> Column:
    return F.regexp_replace(text, "\r\\z", "")


def _chained(parts: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Carry the quote state through ``parts`` (lines, or blocks of them) in ``order``.

    ``out`` and ``in`` are 1 if a part ends inside quotes after starting outside
    or inside them. A part that ends alike either way sets the state, the others
    keep or flip it. See :func:`_inside` for the state that results.
    """
    before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    flips = F.coalesce(F.sum((F.col("out") > F.col("in")).cast("int")).over(before), F.lit(0))
    return (parts.withColumn("flips", flips)
            .withColumn("sets", F.when(F.col("out") == F.col("in"), (F.col("out") + F.col("flips")) % 2))
            .withColumn("set", F.last("sets", ignorenulls=True).over(before)))


def _inside(start: Column) -> Column:
    """1 where a part of :func:`_chained` begins inside quotes, if its group began in state ``start``."""
    return (F.col("flips") + F.coalesce(F.col("set"), start)) % 2


def records(lines: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """One row per record: ``file_path``, ``record_no`` (1-based, the header is 1),
    ``start_line`` and ``text`` (lines joined with LF, one trailing CR dropped)."""
    line, keys = F.col("line"), ["file_path", "block"]
    quotes = line.contains('"')
    parts = lines.select("file_path", "line_no", "line", F.floor(F.col("line_no") / block).alias("block"),
                         (quotes & line.rlike(OPEN_PATTERN)).cast("int").alias("out"),
                         (~quotes | F.concat(F.lit('"'), line).rlike(OPEN_PATTERN)).cast("int").alias("in"))
    local = _chained(parts, keys, "line_no")
    flips, last_set = F.sum((F.col("out") > F.col("in")).cast("int")), F.max_by("sets", F.when(F.col("sets").isNotNull(), F.col("line_no")))
    blocks = local.groupBy(*keys).agg(
        ((flips + F.coalesce(last_set, F.lit(0))) % 2).alias("out"), ((flips + F.coalesce(last_set, F.lit(1))) % 2).alias("in"),
        F.count_if(_inside(F.lit(0)) == 0).alias("starts_out"), F.count_if(_inside(F.lit(1)) == 0).alias("starts_in"))
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = _chained(blocks, ["file_path"], "block").withColumn("start", _inside(F.lit(0))).select(
        *keys, "start", F.coalesce(F.sum(F.when(F.col("start") == 0, F.col("starts_out")).otherwise(F.col("starts_in")))
                                   .over(earlier), F.lit(0)).alias("offset"))
    so_far = Window.partitionBy(*keys).orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = local.join(offsets, keys).withColumn("begins", (_inside(F.col("start")) == 0).cast("int")).withColumn(
        "record_no", F.col("offset") + F.sum("begins").over(so_far))
    grouped = numbered.groupBy("file_path", "record_no").agg(
        F.min("line_no").alias("start_line"), F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("parts"))
    text = F.array_join(F.transform(F.col("parts"), lambda p: p["line"]), "\n")
    return grouped.select("file_path", "record_no", "start_line", drop_trailing_cr(text).alias("text"))


def parse_records(recs: DataFrame) -> DataFrame:
    """Records with ``row_id`` (the header is 0), ``n_fields`` and ``fields``."""
    fields = split_fields(F.col("text"))
    return recs.select("file_path", (F.col("record_no") - 1).alias("row_id"),
                       F.size(fields).cast("int").alias("n_fields"), fields.alias("fields"))


def headers(parsed: DataFrame) -> DataFrame:
    """Each file's names, from its first record: ``file_path``, ``header``. An empty name is the empty string."""
    return parsed.where("row_id = 0").select(
        "file_path", F.transform("fields", lambda f: F.coalesce(f, F.lit(""))).alias("header"))


def positions(heads: DataFrame) -> DataFrame:
    """One row per header field: ``file_path``, ``position`` (1-based), ``column_name``."""
    return heads.select("file_path", F.posexplode("header").alias("pos", "column_name")).select(
        "file_path", (F.col("pos") + 1).cast("int").alias("position"), "column_name")


def header_catalog(lines: DataFrame) -> DataFrame:
    """The names on each file's first line, as :func:`positions`."""
    names = split_fields(drop_trailing_cr(F.col("line")), empty_as_null=False)
    return positions(lines.where("line_no = 1").select("file_path", names.alias("header")))


def file_name(path: Column) -> Column:
    """The last path segment, e.g. ``heart.csv``."""
    return F.element_at(F.split(path, "/"), -1)
