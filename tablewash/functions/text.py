"""Column expressions that parse, repair and compare staged text values.

Every function returns a ``Column`` built from Spark built-ins, so it runs in
whole-stage generated code. Parsers never raise under ANSI mode: text that
does not fit becomes NULL. Patterns end in ``\\z`` rather than ``$`` because a
Java ``$`` also matches before a trailing line feed.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional sign and digits.
INT_PATTERN = r"^[+-]?[0-9]+\z"
# Decimal number: optional sign, digits with at most one point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Month/day/year text as written by spreadsheet exports, e.g. 2/3/2021.
MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# Control (Cc) and format (Cf) characters, such as CR, LF, TAB and zero-width marks.
NONPRINTABLE_PATTERN = r"[\p{Cc}\p{Cf}]"
# Letters that Unicode composes of a plain letter and accents, each with its plain letter.
_PLAIN = {c: unicodedata.normalize("NFD", c)[0] for c in map(chr, range(0xC0, 0x2000))
          if unicodedata.category(c).startswith("L") and all(map(unicodedata.combining, unicodedata.normalize("NFD", c)[1:]))}
_ACCENTED = "".join(c for c, plain in _PLAIN.items() if c != plain)
_UNACCENTED = "".join(_PLAIN[c] for c in _ACCENTED)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_blank(c: str | Column) -> Column:
    """An empty string becomes NULL; a space is kept."""
    return F.nullif(col_of(c), F.lit(""))


def parse_int(c: str | Column, trim: bool = True, to: str = "int") -> Column:
    """Integer text (optional sign and digits) to ``to``; out of range is NULL."""
    s = F.trim(col_of(c)) if trim else col_of(c)
    return F.when(s.rlike(INT_PATTERN), s.try_cast(to))


def parse_long(c: str | Column, trim: bool = True) -> Column:
    return parse_int(c, trim, "bigint")


def is_decimal_text(c: str | Column, trim: bool = True) -> Column:
    s = F.trim(col_of(c)) if trim else col_of(c)
    return s.rlike(DECIMAL_PATTERN)


def parse_double(c: str | Column, trim: bool = True) -> Column:
    """Decimal-number text to double; anything else is NULL."""
    s = F.trim(col_of(c)) if trim else col_of(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def parse_decimal(c: str | Column, precision: int = 28, scale: int = 10,
                  trim: bool = True) -> Column:
    """Decimal-number text to an exact decimal, so sums do not depend on order."""
    s = F.trim(col_of(c)) if trim else col_of(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast(f"decimal({precision},{scale})"))


def parse_money(c: str | Column) -> Column:
    """Money text such as ``$1,060 `` to whole units, rounded half away from zero."""
    s = F.regexp_replace(col_of(c), r"[$, ]", "")
    # The first decimal alone decides, so further ones are cut off rather than rounded into it.
    exact = F.when(s.rlike(DECIMAL_PATTERN), F.regexp_replace(s, r"(\.[0-9])[0-9]+$", "$1").try_cast("decimal(38,6)"))
    return F.round(exact, 0).try_cast("int")


def parse_mdy_date(c: str | Column) -> Column:
    """``M/d/yyyy`` text that is a real calendar date; every other form is NULL."""
    s = col_of(c)
    return F.when(s.rlike(MDY_PATTERN), F.try_to_date(s, "M/d/yyyy"))


def strip_nonprintable(c: str | Column) -> Column:
    """Remove control and format characters; an empty result becomes NULL."""
    return F.nullif(F.regexp_replace(col_of(c), NONPRINTABLE_PATTERN, ""), F.lit(""))


def sanitize_for_csv(c: str | Column) -> Column:
    """One-for-one substitution: ``"`` to ``'``, comma to full stop, TAB and LF to space."""
    return F.translate(col_of(c), '",\t\n', "'.  ")


def fold(c: str | Column) -> Column:
    """The text in lower case and without accents; all else counts, such as spaces, signs and control characters."""
    return F.regexp_replace(F.translate(F.lower(col_of(c)), _ACCENTED, _UNACCENTED), r"\p{Mn}+", "")

