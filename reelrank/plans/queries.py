"""One query per result table, each a function of (spark, data_dir).

``data_dir`` is a folder holding the input tables as ``<name>.parquet``.
Queries that write tables or run streams do so under a fresh folder below
the session's work root (``spark.checkpoint.dir``), so runs never collide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from reelrank.operators import  factors, ratings as rating_ops, realtime, text_neighbours
from reelrank.plans import jobs
from reelrank.sources import logs, text_drops
from reelrank.sources.store import KeyedTable, fresh_folder, overwrite_parquet, written
from reelrank.sources.tables import Tables, stream_path
from reelrank.streaming import jobs as stream_jobs
UPSERT_FROM = "2024-12-16 00:00:00"


# -- shared inputs ------------------------------------------------------------

def _t(spark, data_dir) -> Tables:
    return Tables(spark, data_dir)


def _movies(spark, data_dir) -> DataFrame:
    return text_drops.load_movies(_t(spark, data_dir).movie_lines)


def _tags(spark, data_dir) -> DataFrame:
    return text_drops.load_tags(_t(spark, data_dir).tag_lines)


def _stored_edges(spark, data_dir) -> DataFrame:
    """The similarity pairs out of the stored neighbour lists."""
    return factors.similarity_edges(movie_neighbour_lists(spark, data_dir))


def _events(spark, data_dir) -> DataFrame:
    return logs.rating_events(_t(spark, data_dir).log_records)


# -- ingest -------------------------------------------------------------------

def load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return _movies(spark, data_dir)


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_drops.load_ratings(_t(spark, data_dir).rating_lines)


def load_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tags(spark, data_dir)


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    target = fresh_folder(spark, "quarantine")
    overwrite_parquet(text_drops.quarantine_bad_lines(t.movie_lines, t.rating_lines, t.tag_lines), target)
    return spark.read.parquet(target)


def write_clustered_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return jobs.write_clustered_tables(spark, text_drops.load_movies(t.movie_lines),
                                       text_drops.load_ratings(t.rating_lines),
                                       text_drops.load_tags(t.tag_lines), fresh_folder(spark, "clustered"))


def ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return jobs.ingest_job(spark, t.movie_lines, t.rating_lines, t.tag_lines, fresh_folder(spark, "ingest"))


def merge_rating_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ratings with a new drop: only the drop is written, and readers take each pair's newest rating."""
    t = _t(spark, data_dir)
    table = KeyedTable(spark, fresh_folder(spark, "ratings"), "uid", "mid")
    table.put(t.ratings, "stored", whole=True)
    for _ in range(2):  # a drop that is loaded again changes nothing
        table.put(text_drops.load_ratings(t.rating_lines), "drop")
    return rating_ops.latest_ratings(table.rows(), "_write")


# -- rating table checks ----------------------------------------------------------

def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    target = fresh_folder(spark, "rating_quarantine")
    overwrite_parquet(rating_ops.validate_ratings(_t(spark, data_dir).ratings), target)
    return spark.read.parquet(target)


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_ops.latest_ratings(_t(spark, data_dir).ratings)


def repeated_rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_ops.repeated_rating_pairs(_t(spark, data_dir).ratings)


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_ops.rating_histogram(_t(spark, data_dir).ratings)


def user_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_ops.user_rating_profile(_t(spark, data_dir).ratings)


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_ops.distinct_users(_t(spark, data_dir).ratings)


def training_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_ops.training_triples(_t(spark, data_dir).ratings)


# -- statistics ---------------------------------------------------------------------


def statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.statistics_job(spark, _t(spark, data_dir).ratings, _movies(spark, data_dir),
                               fresh_folder(spark, "statistics"))


# -- factor model -----------------------------------------------------------------------

def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return factors.predict_ratings(t.ratings, t.user_factors, t.movie_factors)


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return factors.prediction_errors(rating_ops.training_triples(t.ratings), t.user_factors, t.movie_factors)


def rmse_of_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return factors.rmse(prediction_errors(spark, data_dir))


def user_top_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return factors.user_top_recs(t.ratings, _movies(spark, data_dir), t.user_factors, t.movie_factors)


def user_top_recs_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return factors.user_top_recs_unseen(t.ratings, _movies(spark, data_dir), t.user_factors, t.movie_factors)


def user_recs_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    target = fresh_folder(spark, "user_recs")
    overwrite_parquet(factors.user_recs_lists(user_top_recs(spark, data_dir)), target)
    return spark.read.parquet(target)


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return factors.item_similarity(_t(spark, data_dir).movie_factors)


def movie_neighbour_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    target = fresh_folder(spark, "movie_recs")
    overwrite_parquet(factors.movie_neighbour_lists(_t(spark, data_dir).movie_factors), target)
    return spark.read.parquet(target)


def similarity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_edges(spark, data_dir)


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return factors.recommendation_coverage(user_top_recs(spark, data_dir), t.movie_factors, _movies(spark, data_dir))


def als_tuning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.als_tuning_job(spark, _t(spark, data_dir).ratings, fresh_folder(spark, "tuning"))


def offline_recommendation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.offline_recommendation_job(spark, _t(spark, data_dir).ratings, _movies(spark, data_dir),
                                           fresh_folder(spark, "offline"))


def fold_in_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh vectors and top lists for users in the log, next to the saved model's other users."""
    t = _t(spark, data_dir)
    stored = KeyedTable(spark, fresh_folder(spark, "user_factors"), "id")
    stored.put(t.user_factors, "trained", whole=True)
    return jobs.fold_in_users_job(t.ratings, _events(spark, data_dir), _movies(spark, data_dir), t.movie_factors, stored)


# -- approximate summaries ------------------------------------------------------------


# -- real-time scoring as batch queries ---------------------------------------------------

def extract_log_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.extract_log_payloads(_t(spark, data_dir).log_records)


def parse_rating_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.parse_rating_events(extract_log_payloads(spark, data_dir))


def recent_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return realtime.recent_ratings(_t(spark, data_dir).ratings)


def event_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    return realtime.event_neighbours(_events(spark, data_dir), _stored_edges(spark, data_dir))


def _seen(spark, data_dir, events) -> DataFrame:
    stored = _t(spark, data_dir).ratings.select("uid", "mid")
    return stored.unionByName(events.select("uid", "mid"))


def _candidates(spark, data_dir, events, near) -> DataFrame:
    return realtime.top_unseen_similar(realtime.newest_events(events), near, _seen(spark, data_dir, events))


def top_unseen_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    return _candidates(spark, data_dir, _events(spark, data_dir), factors.neighbours(movie_neighbour_lists(spark, data_dir)))


def backfill_stream_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    return realtime.backfill_recs(_t(spark, data_dir).ratings, movie_neighbour_lists(spark, data_dir))


# -- streaming -------------------------------------------------------------------------


def _run(query) -> None:
    try:
        query.processAllAvailable()
    finally:
        query.stop()
