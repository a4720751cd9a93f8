"""Streaming jobs: relay, live appends, dead letters, live counts and the
real-time recommender.

Every job takes a streaming DataFrame of log records and writes with a checkpoint.
Results are exactly-once: file sinks commit through their metadata log, and keyed
results are written once for each batch of a query (see ``KeyedTable``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelrank.functions.formats import recs_text
from reelrank.functions.time import year_month
from reelrank.operators.factors import neighbours
from reelrank.operators.realtime import candidate_evidence, recs_for_users, score_candidates, top_unseen_similar
from reelrank.sources.logs import MARKER, extract_log_payloads, rating_events, rejected_events
from reelrank.sources.store import KeyedTable, read_if_present, written
from reelrank.sources.tables import RATINGS_SCHEMA
from reelrank.streaming.state import user_changes

DEFAULT_TRIGGER = "2 seconds"


def _trigger(writer, trigger: str | None, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger or DEFAULT_TRIGGER)


# -- relay -------------------------------------------------------------------

def relay_messages(records: DataFrame, key: str = "log", marker: str = MARKER) -> DataFrame:
    """The published form of each kept record: constant key and raw payload."""
    return extract_log_payloads(records, marker).select(F.lit(key).alias("key"), F.col("payload").alias("value"))


def start_log_relay(records: DataFrame, target: str, checkpoint: str, key: str = "log",
                    kafka: dict | None = None, trigger: str | None = None,
                    available_now: bool = False) -> StreamingQuery:
    """Continuously publish rating payloads of the raw log to the rating topic.

    ``target`` is a folder for a Parquet file sink (exactly once), or, with
    ``kafka`` options, a Kafka topic (the Kafka sink is at least once).
    """
    out = relay_messages(records, key)
    writer = out.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    if kafka is not None:
        writer = writer.format("kafka").options(**kafka).option("topic", target)
        return _trigger(writer, trigger, available_now).start()
    return _trigger(writer.format("parquet").option("path", target), trigger, available_now).start()


# -- live appends ------------------------------------------------------------

def start_rating_appends(records: DataFrame, ratings_path: str, checkpoint: str,
                         trigger: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Append every parsed rating event to the stored rating table, exactly once.

    Events go to the table's ``live`` folder, whose sink log names the committed
    files; batch jobs keep their rows in ``base``.  ``stored_ratings`` reads both.
    """
    events = rating_events(records).select("uid", "mid", "score", "timestamp")
    writer = (events.writeStream.format("parquet").option("path", f"{ratings_path}/live")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(writer, trigger, available_now).start()


def stored_ratings(spark: SparkSession, ratings_path: str) -> DataFrame:
    """The rating table as batch jobs read it: stored rows and the events committed so far."""
    parts = (read_if_present(lambda: spark.read.schema(RATINGS_SCHEMA).parquet(f"{ratings_path}/{part}"))
             for part in ("base", "live"))
    return reduce(DataFrame.unionAll, (p for p in parts if p is not None), spark.createDataFrame([], RATINGS_SCHEMA))


def start_dead_letters(records: DataFrame, dead_letter_path: str, checkpoint: str,
                       trigger: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Append marked records with an empty or unparseable payload to a dead-letter table."""
    bad = rejected_events(records)
    writer = (bad.writeStream.format("parquet").option("path", dead_letter_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(writer, trigger, available_now).start()


# -- keyed results -------------------------------------------------------------

def run_id(batch: DataFrame) -> str:
    """The id of the streaming query that delivers ``batch``: kept over restarts, new for a new checkpoint."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def start_movie_counts(records: DataFrame, table: KeyedTable, checkpoint: str, monthly: bool = False,
                       trigger: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Running event counts per movie (or per month and movie of the event time).

    The totals live in the stream's state store; each micro-batch gives the keys it
    changed, and only these are written.  No watermark: late events count in their
    own month.  ``table`` is keyed by mid, or by yearmonth and mid.
    """
    events = rating_events(records)
    if monthly:
        events = events.withColumn("yearmonth", year_month(F.col("timestamp")))
    counts = events.groupBy(*table.keys).agg(F.count(F.lit(1)).alias("count"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.put(batch, run_id(batch), batch_id)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    return _trigger(writer, trigger, available_now).start()


def start_seen_movies(records: DataFrame, rated: DataFrame, target: str, checkpoint: str,
                      trigger: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Write each (uid, mid) once: of the stored ratings, read as the stream ``rated``, and of the events.

    The pairs written so far are keyed state; new ones are appended to ``target``.
    """
    pairs = rating_events(records).select("uid", "mid").unionByName(rated.select("uid", "mid"))
    writer = (pairs.dropDuplicates(["uid", "mid"]).writeStream.outputMode("append").format("parquet")
              .option("path", target).option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger, available_now).start()


# -- real-time recommendations ---------------------------------------------------

class UserTables:
    """Where the recommender stores its users' recent ratings and lists, under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.history = KeyedTable(spark, f"{root}/history", "uid")
        self.recs = KeyedTable(spark, f"{root}/recs", "uid")

    def history_view(self) -> DataFrame:
        """(uid, mid, score, age) of every user's recent ratings."""
        return _history(self.history.read())


def _history(users: DataFrame) -> DataFrame:
    return (users.select("uid", F.posexplode(F.arrays_zip("mids", "scores")).alias("at", "e"))
            .select("uid", "e.mids", "e.scores", (F.col("at") + 1).alias("age")).toDF("uid", "mid", "score", "age"))


def lists_of(users: DataFrame, near: DataFrame) -> DataFrame:
    """(uid, recs, recs_list) for active users as ``user_changes`` gives them; ``near`` is ``neighbours`` of the edges."""
    newest = users.select("uid", F.get("mids", F.lit(0)).alias("mid"))
    seen = users.select("uid", F.explode("seen").alias("mid"))
    candidates = top_unseen_similar(newest, near, seen)
    lists = recs_for_users(users, score_candidates(candidate_evidence(candidates, _history(users), near)))
    return lists.select("uid", recs_text(F.col("recs")).alias("recs"), F.col("recs").alias("recs_list"))


def start_realtime(records: DataFrame, tables: UserTables, checkpoint: str, edges: DataFrame | None,
                   cached: DataFrame | None = None, rated: DataFrame | None = None,
                   trigger: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Refresh the list of every user with a new rating, on every micro-batch.

    ``cached`` (decoded history lists) and ``rated`` (stored ratings) are streams that
    bring in what was known before.  ``edges`` is the similarity table: the stored lists
    (mid, recs), which every batch reads, or pairs (mid, rid, sim), which are saved once with
    one row for each movie.  Without it, only recent ratings are kept.
    """
    near = neighbours(edges) if edges is not None else None
    if near is not None and "recs" not in edges.columns:
        near = written(near, "neighbours")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        tables.history.put(batch.select("uid", "mids", "scores"), run_id(batch), batch_id)
        if near is not None:
            tables.recs.put(lists_of(batch.where("active"), near), run_id(batch), batch_id)
        batch.unpersist()

    changes = user_changes(rating_events(records), cached, rated)
    writer = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    return _trigger(writer, trigger, available_now).start()
