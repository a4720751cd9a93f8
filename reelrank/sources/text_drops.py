"""Parsers for the three headerless text drops: catalogue, ratings and tags.

A drop is a DataFrame with one ``line`` per row; ``read_drop`` makes one of text files.  Each parser returns the typed
rows of the well-formed lines; ``rejected_*`` returns the others with a
reason, so that accepted plus rejected always equals the drop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.text import evaluate_once, field, parse_double, parse_long, split_fields, trim_control

MOVIE_COLUMNS = ("name", "descri", "timelong", "issue", "shoot", "language",
                 "genres", "actors", "directors")


def read_drop(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a drop's text files; LF, CR and CRLF end a line."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def _with_movie_fields(lines: DataFrame) -> DataFrame:
    fields = split_fields(F.col("line"), r"\^")
    return evaluate_once(
        lines.select("line", fields.alias("_f")),
        F.col("line"),
        F.size("_f").alias("_n"),
        parse_long(trim_control(field(F.col("_f"), 0))).alias("mid"),
        *[trim_control(field(F.col("_f"), i + 1)).alias(c) for i, c in enumerate(MOVIE_COLUMNS)],
    )


def _movie_ok(df: DataFrame) -> Column:
    return (F.col("_n") >= 10) & F.col("mid").isNotNull()


def load_movies(lines: DataFrame) -> DataFrame:
    """Catalogue rows from ``mid^name^descri^...^directors`` lines.

    Lines with fewer than ten fields or a first field that is not a 64-bit
    integer are dropped; fields after the tenth are ignored; every string is
    trimmed of edge control characters.  Repeated lines and mids all stay.
    """
    df = _with_movie_fields(lines)
    return df.where(_movie_ok(df)).select("mid", *MOVIE_COLUMNS)


def rejected_movie_lines(lines: DataFrame) -> DataFrame:
    df = _with_movie_fields(lines)
    return df.where(~_movie_ok(df)).select(
        F.lit("movie_lines").alias("source"), "line",
        F.when(F.col("_n") < 10, "fields").otherwise("number").alias("reason"))


def _with_rating_fields(lines: DataFrame, third: str) -> DataFrame:
    fields = split_fields(F.col("line"), ",")
    trimmed = [trim_control(field(F.col("_f"), i)) for i in range(4)]
    third_col = parse_double(trimmed[2]) if third == "score" else trimmed[2]
    return evaluate_once(
        lines.select("line", fields.alias("_f")),
        F.col("line"),
        F.size("_f").alias("_n"),
        parse_long(trimmed[0]).alias("uid"),
        parse_long(trimmed[1]).alias("mid"),
        third_col.alias(third),
        parse_long(trimmed[3]).alias("timestamp"),
    )


def _rating_ok(third: str) -> Column:
    ok = (F.col("_n") >= 4) & F.col("uid").isNotNull() & F.col("mid").isNotNull() & F.col("timestamp").isNotNull()
    return ok & F.col(third).isNotNull()


def load_ratings(lines: DataFrame) -> DataFrame:
    """Rating rows from ``uid,mid,score,timestamp`` lines.

    Ids and the timestamp must be 64-bit integers and the score a finite
    decimal; extra fields are ignored and nothing is range-checked.
    """
    df = _with_rating_fields(lines, "score")
    return df.where(_rating_ok("score")).select("uid", "mid", "score", "timestamp")


def rejected_rating_lines(lines: DataFrame) -> DataFrame:
    df = _with_rating_fields(lines, "score")
    return df.where(~_rating_ok("score")).select(
        F.lit("rating_lines").alias("source"), "line",
        F.when(F.col("_n") < 4, "fields").otherwise("number").alias("reason"))


def load_tags(lines: DataFrame) -> DataFrame:
    """Tag rows from ``uid,mid,tag,timestamp`` lines, keeping the tag's case."""
    df = _with_rating_fields(lines, "tag")
    return df.where(_rating_ok("tag")).select("uid", "mid", "tag", "timestamp")


def rejected_tag_lines(lines: DataFrame) -> DataFrame:
    df = _with_rating_fields(lines, "tag")
    return df.where(~_rating_ok("tag")).select(
        F.lit("tag_lines").alias("source"), "line",
        F.when(F.col("_n") < 4, "fields").otherwise("number").alias("reason"))


def quarantine_bad_lines(movie_lines: DataFrame, rating_lines: DataFrame, tag_lines: DataFrame) -> DataFrame:
    """Every rejected line of the three drops with its drop name and reason."""
    return (rejected_movie_lines(movie_lines)
            .unionByName(rejected_rating_lines(rating_lines))
            .unionByName(rejected_tag_lines(tag_lines)))


# Reference SQL (DuckDB) for the parsers, over views named like the drops.
# Field i of a split line is l[i] (1-based, NULL past the end).
_SQL_TRIM = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_SQL_INT = "CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"
_SQL_DEC = ("CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') "
            "AND isfinite(TRY_CAST({x} AS DOUBLE)) THEN TRY_CAST({x} AS DOUBLE) END")


def sql_trim(x: str) -> str:
    return _SQL_TRIM.format(x=x)


def sql_int(x: str) -> str:
    return _SQL_INT.format(x=x)


def sql_dec(x: str) -> str:
    return _SQL_DEC.format(x=x)


PARSED_MOVIE_LINES_SQL = f"""
SELECT line, len(l) AS n, {sql_int(sql_trim('l[1]'))} AS mid,
       {', '.join(f"{sql_trim(f'l[{i + 2}]')} AS {c}" for i, c in enumerate(MOVIE_COLUMNS))}
FROM (SELECT line, string_split(line, '^') AS l FROM movie_lines)
"""

LOAD_MOVIES_SQL = f"""
SELECT mid, {', '.join(MOVIE_COLUMNS)} FROM ({PARSED_MOVIE_LINES_SQL}) WHERE n >= 10 AND mid IS NOT NULL
"""


def _parsed_comma_sql(table: str, third: str) -> str:
    third_expr = sql_dec(sql_trim('l[3]')) if third == "score" else sql_trim('l[3]')
    return f"""
SELECT line, len(l) AS n, {sql_int(sql_trim('l[1]'))} AS uid, {sql_int(sql_trim('l[2]'))} AS mid,
       {third_expr} AS {third}, {sql_int(sql_trim('l[4]'))} AS timestamp
FROM (SELECT line, string_split(line, ',') AS l FROM {table})
"""


PARSED_RATING_LINES_SQL = _parsed_comma_sql("rating_lines", "score")
PARSED_TAG_LINES_SQL = _parsed_comma_sql("tag_lines", "tag")
_COMMA_OK = "n >= 4 AND uid IS NOT NULL AND mid IS NOT NULL AND timestamp IS NOT NULL AND {third} IS NOT NULL"

LOAD_RATINGS_SQL = f"""
SELECT uid, mid, score, timestamp FROM ({PARSED_RATING_LINES_SQL}) WHERE {_COMMA_OK.format(third='score')}
"""

LOAD_TAGS_SQL = f"""
SELECT uid, mid, tag, timestamp FROM ({PARSED_TAG_LINES_SQL}) WHERE {_COMMA_OK.format(third='tag')}
"""

QUARANTINE_BAD_LINES_SQL = f"""
SELECT 'movie_lines' AS source, line, CASE WHEN n < 10 THEN 'fields' ELSE 'number' END AS reason
FROM ({PARSED_MOVIE_LINES_SQL}) WHERE NOT (n >= 10 AND mid IS NOT NULL)
UNION ALL
SELECT 'rating_lines', line, CASE WHEN n < 4 THEN 'fields' ELSE 'number' END
FROM ({PARSED_RATING_LINES_SQL}) WHERE NOT ({_COMMA_OK.format(third='score')})
UNION ALL
SELECT 'tag_lines', line, CASE WHEN n < 4 THEN 'fields' ELSE 'number' END
FROM ({PARSED_TAG_LINES_SQL}) WHERE NOT ({_COMMA_OK.format(third='tag')})
"""
