"""Rating events cut out of raw application log records.

Works the same on a static table and on a streaming DataFrame of records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.text import evaluate_once, field, parse_double, parse_long, split_fields, trim_control
from reelrank.sources.text_drops import sql_dec, sql_int, sql_trim

MARKER = "abc:"


def marked_records(records: DataFrame, marker: str = MARKER) -> DataFrame:
    """Records whose value holds the marker, with the raw payload after it.

    The payload runs from the first marker to the next one or the end, and is
    not trimmed; it may be empty.
    """
    return (records.where(F.instr(F.col("value"), marker) > 0)
            .withColumn("payload", F.split_part(F.col("value"), F.lit(marker), F.lit(2))))


def extract_log_payloads(records: DataFrame, marker: str = MARKER) -> DataFrame:
    """(partition, offset, payload) of every record carrying a non-empty payload."""
    return (marked_records(records, marker)
            .where(F.length("payload") > 0)
            .select("partition", "offset", "payload"))


def _payload_fields(payloads: DataFrame) -> DataFrame:
    fields = split_fields(F.col("payload"), r"\|")
    trimmed = [trim_control(field(F.col("_f"), i)) for i in range(4)]
    return evaluate_once(
        payloads.withColumn("_f", fields),
        *[F.col(c) for c in payloads.columns], F.col("_f"),
        F.size("_f").alias("_n"),
        parse_long(trimmed[0]).alias("uid"),
        parse_long(trimmed[1]).alias("mid"),
        parse_double(trimmed[2]).alias("score"),
        parse_long(trimmed[3]).alias("timestamp"),
    )


def _event_ok():
    return ((F.col("_n") >= 4) & F.col("uid").isNotNull() & F.col("mid").isNotNull()
            & F.col("score").isNotNull() & F.col("timestamp").isNotNull())


def parse_rating_events(payloads: DataFrame) -> DataFrame:
    """Typed events from ``uid|mid|score|timestamp`` payloads; malformed ones dropped.

    Keeps ``partition`` and ``offset`` and any other columns of the input.
    """
    df = _payload_fields(payloads)
    keep = [c for c in payloads.columns if c not in ("payload", "uid", "mid", "score", "timestamp")]
    return df.where(_event_ok()).select(*keep, "uid", "mid", "score", "timestamp")


def rating_events(records: DataFrame, marker: str = MARKER) -> DataFrame:
    """Parsed events straight from log records, with the broker append time."""
    payloads = (marked_records(records, marker).where(F.length("payload") > 0)
                .select("partition", "offset", F.col("timestamp").alias("appended"), "payload"))
    return parse_rating_events(payloads)


def rejected_events(records: DataFrame, marker: str = MARKER) -> DataFrame:
    """Marked records whose payload is empty or unparseable, with a reason."""
    df = _payload_fields(marked_records(records, marker).select("partition", "offset", "value", "payload"))
    reason = (F.when(F.length("payload") == 0, "empty")
              .when(F.col("_n") < 4, "fields")
              .otherwise("number"))
    return df.where(~_event_ok() | (F.length("payload") == 0)).select(
        "partition", "offset", "value", reason.alias("reason"))


# Reference SQL (DuckDB) over a ``log_records`` view.

MARKED_RECORDS_SQL = """
SELECT partition, "offset", timestamp AS appended, value, split_part(value, 'abc:', 2) AS payload
FROM log_records WHERE contains(value, 'abc:')
"""

EXTRACT_LOG_PAYLOADS_SQL = f"""
SELECT partition, "offset", payload FROM ({MARKED_RECORDS_SQL}) WHERE length(payload) > 0
"""

_PAYLOAD_FIELDS_SQL = f"""
SELECT *, len(l) AS n, {sql_int(sql_trim('l[1]'))} AS uid, {sql_int(sql_trim('l[2]'))} AS mid,
       {sql_dec(sql_trim('l[3]'))} AS score, {sql_int(sql_trim('l[4]'))} AS ts
FROM (SELECT *, string_split(payload, '|') AS l FROM ({MARKED_RECORDS_SQL}))
"""
_EVENT_OK = "n >= 4 AND uid IS NOT NULL AND mid IS NOT NULL AND score IS NOT NULL AND ts IS NOT NULL"

RATING_EVENTS_SQL = f"""
SELECT partition, "offset", appended, uid, mid, score, ts AS timestamp
FROM ({_PAYLOAD_FIELDS_SQL}) WHERE length(payload) > 0 AND {_EVENT_OK}
"""

PARSE_RATING_EVENTS_SQL = f"""
SELECT partition, "offset", uid, mid, score, timestamp FROM ({RATING_EVENTS_SQL})
"""

QUARANTINE_BAD_EVENTS_SQL = f"""
SELECT partition, "offset", value,
       CASE WHEN length(payload) = 0 THEN 'empty' WHEN n < 4 THEN 'fields' ELSE 'number' END AS reason
FROM ({_PAYLOAD_FIELDS_SQL}) WHERE length(payload) = 0 OR NOT ({_EVENT_OK})
"""

LOG_RELAY_STREAM_SQL = f"""
SELECT 'log' AS key, payload AS value FROM ({EXTRACT_LOG_PAYLOADS_SQL})
"""

STREAM_APPEND_RATINGS_SQL = f"""
SELECT uid, mid, score, timestamp FROM ({RATING_EVENTS_SQL})
"""

STREAM_MOVIE_RATING_COUNTS_SQL = f"""
SELECT mid, count(*) AS count FROM ({RATING_EVENTS_SQL}) GROUP BY mid
"""

STREAM_MONTHLY_COUNTS_SQL = f"""
SELECT mid, count(*) AS count, CAST(strftime(make_timestamp(timestamp * 1000000), '%Y%m') AS INT) AS yearmonth
FROM ({RATING_EVENTS_SQL}) GROUP BY ALL
"""

LIVE_RATING_TABLE_SQL = f"SELECT uid, mid, score, timestamp FROM ratings UNION ALL ({STREAM_APPEND_RATINGS_SQL})"
