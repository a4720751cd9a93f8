"""Parsing helpers for delimited text: trimming and strict number rules.

All rules run as built-in Spark expressions so that parsing stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The characters at or below U+0020 (space, tab, CR, LF, ...), which Java's
# String.trim removes from both ends.  Spark's plain trim only removes spaces.
_EDGE_CONTROL = "".join(chr(c) for c in range(0x21))

# An integer: optional sign, then decimal digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def trim_control(col: Column) -> Column:
    """Remove leading and trailing characters at or below U+0020."""
    return F.btrim(col, F.lit(_EDGE_CONTROL))


def parse_long(text: Column) -> Column:
    """Integer text fitting 64 bits as BIGINT, else null.  Expects trimmed text."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Finite decimal text as DOUBLE, else null.  Expects trimmed text."""
    value = text.try_cast("double")
    finite = (F.abs(value) != F.lit(float("inf")))
    return F.when(text.rlike(DECIMAL_PATTERN) & finite, value)


def split_fields(line: Column, delimiter_regex: str) -> Column:
    """Split on a delimiter, keeping trailing empty fields (no quoting)."""
    return F.split(line, delimiter_regex, -1)


def field(fields: Column, index: int) -> Column:
    """0-based field access that yields null past the end instead of failing."""
    return F.get(fields, index)


def evaluate_once(df: DataFrame, *cols: Column) -> DataFrame:
    """Select ``cols`` so that each is computed once per row.

    Catalyst substitutes projected expressions into the filters above them,
    so a filter on several parsed fields repeats every split and pattern match
    per reference, and the generated code grows until compiling it costs more
    than running it.  Columns that come out of a one-row generator are
    computed once and then referenced.
    """
    return df.select(F.inline(F.array(F.struct(*cols))))


def simple_lower(text: Column) -> Column:
    """Lower case, character by character.

    Two capitals do not map to one fixed letter in Spark's ``lower``: a sigma at the
    end of a word and a dotted I.  They are mapped beforehand.
    """
    return F.lower(F.translate(text, "\u03a3\u0130", "\u03c3i"))
