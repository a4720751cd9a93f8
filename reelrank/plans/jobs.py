"""The entry-point jobs: ingest, statistics, offline recommendation, tuning.

Each job reads its inputs, writes its tables under a store folder (every
table replaced, never appended) and returns a small result: a manifest of
written tables and their row counts, or the tuning winner.  Jobs read back
what they wrote before building on it, which cuts lineage at a durable
table: a lost executor recomputes from the table, not from the raw drops.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import als, catalog, factors, popularity
from reelrank.operators.fold_in import fold_in_users
from reelrank.operators.ratings import training_triples
from reelrank.sources import text_drops
from reelrank.sources.store import KeyedTable, fresh_folder, overwrite_parquet, write_clustered, written
from reelrank.sources.text_drops import (
    LOAD_MOVIES_SQL, LOAD_RATINGS_SQL, LOAD_TAGS_SQL, QUARANTINE_BAD_LINES_SQL,
)
from reelrank.streaming import jobs as stream_jobs


def _manifest(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "table string, rows bigint")


def write_clustered_tables(spark: SparkSession, movies: DataFrame, ratings: DataFrame, tags: DataFrame,
                           store: str, tags_key: str = "mid") -> DataFrame:
    """Write movies by mid, ratings by uid and tags by ``tags_key``; return the manifest."""
    write_clustered(movies, f"{store}/movies", ["mid"])
    write_clustered(ratings, f"{store}/ratings", ["uid", "mid", "timestamp"])
    write_clustered(tags, f"{store}/tags", list(dict.fromkeys([tags_key, "uid", "mid", "timestamp"])))
    return _manifest(spark, [(name, spark.read.parquet(f"{store}/{name}").count())
                             for name in ("movies", "ratings", "tags")])


def export_search_documents(documents: DataFrame, target: str) -> None:
    """Replace the search corpus at ``target`` with one JSON document per line."""
    documents.write.mode("overwrite").json(target)


def ingest_job(spark: SparkSession, movie_lines: DataFrame, rating_lines: DataFrame, tag_lines: DataFrame,
               store: str) -> DataFrame:
    """Parse the three drops, quarantine bad lines, store typed tables and search documents."""
    overwrite_parquet(text_drops.quarantine_bad_lines(movie_lines, rating_lines, tag_lines), f"{store}/rejected")
    write_clustered(text_drops.load_movies(movie_lines), f"{store}/movies", ["mid"])
    write_clustered(text_drops.load_ratings(rating_lines), f"{store}/ratings", ["uid", "mid", "timestamp"])
    write_clustered(text_drops.load_tags(tag_lines), f"{store}/tags", ["uid", "mid", "timestamp"])
    movies = spark.read.parquet(f"{store}/movies")
    tags = spark.read.parquet(f"{store}/tags")
    documents = catalog.search_documents(catalog.movies_with_tags(movies, catalog.tags_per_movie(tags)))
    export_search_documents(documents, f"{store}/search_documents")
    counts = [(name, spark.read.parquet(f"{store}/{name}").count()) for name in ("movies", "ratings", "tags")]
    counts.append(("search_documents", spark.read.json(f"{store}/search_documents").count()))
    counts.append(("rejected", spark.read.parquet(f"{store}/rejected").count()))
    return _manifest(spark, counts)


def statistics_job(spark: SparkSession, ratings: DataFrame, movies: DataFrame, store: str) -> DataFrame:
    """Write all-time counts, monthly counts, averages and genre top-10 lists.

    The rating columns the four outputs need are read once and kept in memory
    (spilling to disk) for all of them.
    """
    shared = ratings.select("mid", "score", "timestamp").persist(StorageLevel.MEMORY_AND_DISK)
    overwrite_parquet(popularity.rating_counts(shared), f"{store}/rate_more_movies")
    overwrite_parquet(popularity.monthly_rating_counts(shared), f"{store}/rate_more_recently_movies")
    overwrite_parquet(popularity.average_scores(shared), f"{store}/average_movies")
    averages = spark.read.parquet(f"{store}/average_movies")
    top = popularity.genre_top_movies(popularity.genre_membership(movies, averages))
    overwrite_parquet(popularity.genre_top_lists(top), f"{store}/genres_top_movies")
    shared.unpersist()
    names = ("rate_more_movies", "rate_more_recently_movies", "average_movies", "genres_top_movies")
    return _manifest(spark, [(n, spark.read.parquet(f"{store}/{n}").count()) for n in names])


def offline_recommendation_job(spark: SparkSession, ratings: DataFrame, movies: DataFrame, store: str,
                               rank: int = 50, iterations: int = 10, reg: float = 0.01, seed: int = 42,
                               k: int = 20, min_sim: float = 0.6) -> DataFrame:
    """Train on all ratings, then store user top-k lists and movie neighbour lists."""
    users, items = als.fit_factors(training_triples(ratings), rank, iterations, reg, seed)
    overwrite_parquet(users, f"{store}/user_factors")
    overwrite_parquet(items, f"{store}/movie_factors")
    users = spark.read.parquet(f"{store}/user_factors")
    items = spark.read.parquet(f"{store}/movie_factors")
    scored = ratings.where(F.col("score").isNotNull())
    top = factors.user_top_recs(scored, movies, users, items, k)
    overwrite_parquet(factors.lists_for_all(scored, factors.user_recs_lists(top)), f"{store}/user_recs")
    overwrite_parquet(factors.movie_neighbour_lists(items, min_sim), f"{store}/movie_recs")
    return spark.read.parquet(f"{store}/user_recs")


def fold_in_users_job(ratings: DataFrame, events: DataFrame, movies: DataFrame, movie_factors: DataFrame,
                      stored: KeyedTable, reg: float = 0.01, k: int = 20) -> DataFrame:
    """Fit the vectors of all users with events anew, store them, and return these users' top k movies.

    ``stored`` holds the user vectors (id, features); only the fitted users' rows are
    written, all others stay as they are.
    """
    rows = training_triples(ratings).unionByName(events.select("uid", "mid", "score"))
    users = written(events.select("uid").distinct(), "active-users")
    active = rows.join(users, "uid", "left_semi")
    fitted = written(fold_in_users(active, movie_factors, reg, users.count()).select("id", "features"), "fitted-users")
    stored.put(fitted, f"fold-in-{uuid.uuid4().hex}")
    return factors.top_recs(fitted, factors.candidate_movies(movie_factors, movies), k)


def served_lists_job(store: str, lists: DataFrame) -> DataFrame:
    """Replace the stored lists that users are shown."""
    overwrite_parquet(lists, f"{store}/served_lists")
    return lists.sparkSession.read.parquet(f"{store}/served_lists")


def full_refresh_job(spark: SparkSession, movie_path: str, rating_path: str, tag_path: str, records: DataFrame,
                     cached: DataFrame, store: str) -> DataFrame:
    """Everything from text files to live lists, each stage on the tables that earlier ones stored.

    ``records`` is the log and ``cached`` the decoded history lists, both as streams.
    All tables under ``store`` are replaced.  Returns their names and row counts; the
    movies' neighbour lists are stored but not listed, as their number depends on training.
    """
    drops = (text_drops.read_drop(spark, path) for path in (movie_path, rating_path, tag_path))
    manifest = ingest_job(spark, *drops, store)
    ratings, movies = (spark.read.parquet(f"{store}/{name}") for name in ("ratings", "movies"))
    manifest = manifest.unionByName(statistics_job(spark, ratings, movies, store))
    lists = offline_recommendation_job(spark, ratings, movies, store)

    run = fresh_folder(spark, "refresh")
    live = stream_jobs.UserTables(spark, run)
    stream_jobs.start_realtime(records, live, f"{run}/checkpoint", spark.read.parquet(f"{store}/movie_recs"), cached,
                               spark.readStream.schema(ratings.schema).parquet(f"{store}/ratings"),
                               available_now=True).awaitTermination()
    overwrite_parquet(live.recs.read(), f"{store}/stream_recs")
    counts = [("user_recs", lists.count()), ("stream_recs", spark.read.parquet(f"{store}/stream_recs").count())]
    return manifest.unionByName(_manifest(spark, counts))


def als_tuning_job(spark: SparkSession, ratings: DataFrame, store: str) -> DataFrame:
    """Run the grid search, record the whole grid, return the best point."""
    grid = als.als_grid_search(training_triples(ratings))
    overwrite_parquet(grid.coalesce(1), f"{store}/als_grid")
    return als.best_params(spark.read.parquet(f"{store}/als_grid"))


# Reference SQL (DuckDB) of the job manifests, over views named like the drops.

WRITE_CLUSTERED_TABLES_SQL = f"""
SELECT 'movies' AS "table", count(*) AS rows FROM ({LOAD_MOVIES_SQL})
UNION ALL SELECT 'ratings', count(*) FROM ({LOAD_RATINGS_SQL})
UNION ALL SELECT 'tags', count(*) FROM ({LOAD_TAGS_SQL})
"""

INGEST_JOB_SQL = f"""
{WRITE_CLUSTERED_TABLES_SQL}
UNION ALL SELECT 'search_documents', count(DISTINCT mid) FROM ({LOAD_MOVIES_SQL})
UNION ALL SELECT 'rejected', count(*) FROM ({QUARANTINE_BAD_LINES_SQL})
"""
