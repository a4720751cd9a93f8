"""Rating-table operators: quality rules, current ratings, user summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from reelrank.sources.text_drops import LOAD_RATINGS_SQL

RATING_COLUMNS = ("uid", "mid", "score", "timestamp")


def training_triples(ratings: DataFrame) -> DataFrame:
    """The (uid, mid, score) rows of model training: every non-null score."""
    return ratings.where(F.col("score").isNotNull()).select("uid", "mid", "score")


def distinct_users(ratings: DataFrame) -> DataFrame:
    """Users with at least one rating row."""
    return ratings.select("uid").distinct()


def _newest_key(source_rank=None):
    """Order of 'newer' rows: timestamp (null oldest), [source], score (null lowest)."""
    parts = [F.col("timestamp").isNotNull().alias("a"), F.col("timestamp").alias("b")]
    if source_rank is not None:
        parts.append(source_rank.alias("c"))
    parts += [F.col("score").isNotNull().alias("d"), F.col("score").alias("e")]
    return F.struct(*parts)


def latest_ratings(ratings: DataFrame, write: str | None = None) -> DataFrame:
    """Each (uid, mid)'s newest row, collapsing repeats and re-ratings.

    Of rows with the same time, those of a later ``write`` (the number of the load
    that brought them, if given) come first, then the higher score.  ``max`` over a
    struct key is a partial aggregate: a hot user or movie is combined map-side and
    never gathered whole in one task.
    """
    best = ratings.groupBy("uid", "mid").agg(
        F.max(F.struct(_newest_key(F.col(write) if write else None).alias("k"), F.col("score").alias("score"),
                       F.col("timestamp").alias("timestamp"))).alias("b"))
    return best.select("uid", "mid", F.col("b.score").alias("score"), F.col("b.timestamp").alias("timestamp"))


def validate_ratings(ratings: DataFrame) -> DataFrame:
    """Rows breaking the rating rules, each with the first rule it fails.

    Rules in order: null_score, null_timestamp, score_range (outside 0.5..5.0
    or not a half step), duplicate (k identical passing rows flag k - 1).
    """
    s, ts = F.col("score"), F.col("timestamp")
    first_reason = (F.when(s.isNull(), "null_score")
                    .when(ts.isNull(), "null_timestamp")
                    .when((s < 0.5) | (s > 5.0) | (F.floor(s * 2) != s * 2), "score_range"))
    tagged = ratings.select(*RATING_COLUMNS, first_reason.alias("reason"))
    broken = tagged.where(F.col("reason").isNotNull())
    # Copies are counted, which partial aggregation spreads over all tasks, and
    # k - 1 rows come back from each count, a bounded run at a time.
    extra = (tagged.where(F.col("reason").isNull()).groupBy(*RATING_COLUMNS)
             .agg((F.count(F.lit(1)) - 1).alias("_extra")).where(F.col("_extra") > 0)
             .withColumn("_from", F.explode(F.sequence(F.lit(1).cast("bigint"), "_extra", F.lit(10_000).cast("bigint")))))
    copies = (extra.withColumn("_copy", F.explode(F.sequence("_from", F.least("_extra", F.col("_from") + 9_999))))
              .select(*RATING_COLUMNS, F.lit("duplicate").alias("reason")))
    return broken.unionByName(copies)


def repeated_rating_pairs(ratings: DataFrame) -> DataFrame:
    """(uid, mid) pairs rated more than once: row count, distinct scores, latest score."""
    agg = ratings.groupBy("uid", "mid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("score").alias("scores"),
        F.max(F.struct(_newest_key().alias("k"), F.col("score").alias("score"))).alias("b"))
    return (agg.where(F.col("rows") >= 2)
            .select("uid", "mid", "rows", F.col("scores").cast("bigint"), F.col("b.score").alias("latest_score")))


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rating rows per (mid, score), null scores left out."""
    return (ratings.where(F.col("score").isNotNull())
            .groupBy("mid", "score").agg(F.count(F.lit(1)).alias("count")))


def user_rating_profile(ratings: DataFrame) -> DataFrame:
    """Per-user counts, mean score and first and last rating time."""
    return ratings.groupBy("uid").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.countDistinct("mid").cast("bigint").alias("movies"),
        F.avg("score").alias("avg_score"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"))


# Reference SQL (DuckDB) over a ``ratings`` view.

TRAINING_TRIPLES_SQL = "SELECT uid, mid, score FROM ratings WHERE score IS NOT NULL"

DISTINCT_USERS_SQL = "SELECT DISTINCT uid FROM ratings"

LATEST_RATINGS_SQL = """
SELECT uid, mid, score, timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY uid, mid ORDER BY timestamp DESC NULLS LAST,
                                 score DESC NULLS LAST) AS rn FROM ratings) WHERE rn = 1
"""

MERGE_RATING_DROP_SQL = f"""
SELECT uid, mid, score, timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY uid, mid ORDER BY timestamp DESC NULLS LAST, src DESC,
                                 score DESC NULLS LAST) AS rn
  FROM (SELECT *, 0 AS src FROM ratings UNION ALL SELECT *, 1 AS src FROM ({LOAD_RATINGS_SQL})))
WHERE rn = 1
"""

VALIDATE_RATINGS_SQL = """
WITH r AS (
  SELECT *, CASE WHEN score IS NULL THEN 'null_score' WHEN timestamp IS NULL THEN 'null_timestamp'
                 WHEN score < 0.5 OR score > 5.0 OR floor(score * 2) <> score * 2 THEN 'score_range' END AS reason
  FROM ratings)
SELECT uid, mid, score, timestamp, reason FROM r WHERE reason IS NOT NULL
UNION ALL
SELECT uid, mid, score, timestamp, 'duplicate' FROM (
  SELECT *, row_number() OVER (PARTITION BY uid, mid, score, timestamp) AS rn FROM r WHERE reason IS NULL)
WHERE rn > 1
"""

REPEATED_RATING_PAIRS_SQL = f"""
SELECT p.uid, p.mid, p.rows, p.scores, l.score AS latest_score
FROM (SELECT uid, mid, count(*) AS rows, count(DISTINCT score) AS scores FROM ratings GROUP BY uid, mid
      HAVING count(*) >= 2) p
JOIN ({LATEST_RATINGS_SQL}) l USING (uid, mid)
"""

RATING_HISTOGRAM_SQL = """
SELECT mid, score, count(*) AS count FROM ratings WHERE score IS NOT NULL GROUP BY mid, score
"""

USER_RATING_PROFILE_SQL = """
SELECT uid, count(*) AS ratings, count(DISTINCT mid) AS movies, avg(score) AS avg_score,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM ratings GROUP BY uid
"""
