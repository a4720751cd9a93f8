"""Trimming and once-per-row parsing helpers on made-up edge-case strings."""

from pyspark.sql import functions as F

from reelrank.functions.text import evaluate_once, parse_double, parse_long, trim_control


def _java_trim(s):
    """String.trim: drop leading and trailing characters at or below U+0020."""
    start, end = 0, len(s)
    while start < end and ord(s[start]) <= 0x20:
        start += 1
    while end > start and ord(s[end - 1]) <= 0x20:
        end -= 1
    return s[start:end]


def test_trim_control_matches_java_trim(spark):
    # Made-up values: NUL, tabs, CR/LF, a non-breaking space (kept) and inner spaces (kept).
    values = ["  12 ", "\t\n7\r", "\x00\x1f5\x20", " 9 ", " a b ", "", "   ", "\x7f1\x7f"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r["t"] for r in df.select(trim_control(F.col("s")).alias("t")).collect()]
    assert got == [_java_trim(v) for v in values]


def test_evaluate_once_keeps_rows_and_values(spark):
    # Made-up fields: good numbers, a sign, an overflow, a fraction in an integer field, junk.
    values = ["1", "+2", "-3", "99999999999999999999", "1.5", "x", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    once = evaluate_once(df, F.col("s"), parse_long(F.col("s")).alias("n"), parse_double(F.col("s")).alias("d"))
    rows = once.where(F.col("n").isNotNull() | F.col("d").isNotNull()).collect()
    assert [(r["s"], r["n"], r["d"]) for r in rows] == [
        ("1", 1, 1.0), ("+2", 2, 2.0), ("-3", -3, -3.0), ("99999999999999999999", None, 1e20), ("1.5", None, 1.5)]
    assert once.count() == len(values)
