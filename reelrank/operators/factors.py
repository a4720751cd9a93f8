"""Operators over a latent-factor model stored as (id, features) tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.blocks import block_cosine_lists, block_predictions, block_top_k
from reelrank.operators.ranking import nest_recs
from reelrank.sources.text_drops import LOAD_MOVIES_SQL


def predict_ratings(pairs: DataFrame, user_factors: DataFrame, movie_factors: DataFrame) -> DataFrame:
    """Dot-product prediction for each distinct (uid, mid) pair with both vectors."""
    distinct_pairs = pairs.select("uid", "mid").distinct().withColumn("score", F.lit(None).cast("double"))
    return block_predictions(distinct_pairs, user_factors, movie_factors).select("uid", "mid", "prediction")


def prediction_errors(triples: DataFrame, user_factors: DataFrame, movie_factors: DataFrame) -> DataFrame:
    """score - prediction for every rating row whose user and movie have vectors.

    Factor ids are unique, so a pair rated k times gives k rows.
    """
    return (block_predictions(triples, user_factors, movie_factors)
            .withColumn("err", F.col("score") - F.col("prediction")))


def rmse(errors: DataFrame) -> DataFrame:
    """Root mean squared ``err`` and the row count; rmse is null with no rows."""
    return errors.agg(F.sqrt(F.avg(F.col("err") * F.col("err"))).alias("rmse"),
                      F.count(F.lit(1)).alias("n"))


def candidate_movies(movie_factors: DataFrame, movies: DataFrame) -> DataFrame:
    """Movie vectors restricted to ids that have a catalogue row."""
    return movie_factors.join(movies.select(F.col("mid").alias("id")).distinct(), "id", "left_semi")


def rating_users(user_factors: DataFrame, ratings: DataFrame) -> DataFrame:
    """User vectors restricted to users that have a rating row."""
    return user_factors.join(ratings.select(F.col("uid").alias("id")).distinct(), "id", "left_semi")


def user_top_recs(ratings: DataFrame, movies: DataFrame, user_factors: DataFrame,
                  movie_factors: DataFrame, k: int = 20) -> DataFrame:
    """Each rating user's k catalogue movies with the highest dot product.

    Already-rated movies are included.  Exact: blocks of users meet blocks of
    movies in NumPy.
    """
    return top_recs(rating_users(user_factors, ratings), candidate_movies(movie_factors, movies), k)


def user_top_recs_unseen(ratings: DataFrame, movies: DataFrame, user_factors: DataFrame,
                         movie_factors: DataFrame, k: int = 20) -> DataFrame:
    """As ``user_top_recs`` but without movies the user has any rating row for."""
    return top_recs(rating_users(user_factors, ratings), candidate_movies(movie_factors, movies), k, ratings)


def top_recs(users: DataFrame, items: DataFrame, k: int = 20, seen: DataFrame | None = None) -> DataFrame:
    """(uid, rid, r, rank): each user's k best items by dot product, without its ``seen`` (uid, mid) pairs."""
    pairs = None if seen is None else seen.select("uid", F.col("mid").alias("rid"))
    return block_top_k(users, items, k, pairs)


def user_recs_lists(top: DataFrame) -> DataFrame:
    """Each user's ranked (rid, r) list as one row."""
    return nest_recs(top, "uid")


def lists_for_all(users: DataFrame, lists: DataFrame) -> DataFrame:
    """One row per distinct uid of ``users``: its list, or an empty one."""
    empty = F.array().cast("array<struct<rid:bigint,r:double>>")
    return (users.select("uid").distinct().join(lists, "uid", "left")
            .select("uid", F.coalesce(F.col("recs"), empty).alias("recs")))


def item_similarity(movie_factors: DataFrame, min_sim: float = 0.6) -> DataFrame:
    """Ordered pairs of different movies with cosine strictly above ``min_sim``."""
    return similarity_edges(movie_neighbour_lists(movie_factors, min_sim))


def movie_neighbour_lists(movie_factors: DataFrame, min_sim: float = 0.6) -> DataFrame:
    """Each movie's full list of movies with cosine strictly above ``min_sim``, best first (r = cosine).

    The lists are made whole where the vectors meet, so pairs are never shuffled one by one.
    """
    return block_cosine_lists(movie_factors, min_sim)


def similarity_edges(neighbour_lists: DataFrame) -> DataFrame:
    """Movie pairs out of neighbour lists, one per list entry."""
    return neighbour_lists.select("mid", F.inline("recs").alias("rid", "sim"))


def neighbours(edges: DataFrame, of: str = "mid", to: str = "rid") -> DataFrame:
    """(movie, near, far): for each ``of`` its ``to`` ids, most similar first, then by id; ``far`` is minus their similarity.

    One row for each movie lets a lookup compare whole sets of ids in place.  Joining the
    edges themselves would make a row for every neighbour of every movie looked up.

    ``edges`` are pairs (mid, rid, sim), or the stored lists (mid, recs) that such pairs
    come from.  Lists are taken as they are: they are in order, hold every pair in both
    directions, and so need no grouping.
    """
    if "recs" in edges.columns:
        return edges.select(F.col("mid").alias("movie"), F.col("recs.rid").alias("near"),
                            F.transform("recs", lambda e: -e["r"]).alias("far"))
    pairs = F.sort_array(F.collect_list(F.struct((-F.col("sim")).alias("far"), F.col(to).alias("id"))))
    return (edges.groupBy(F.col(of).alias("movie")).agg(pairs.alias("pairs"))
            .select("movie", F.col("pairs.id").alias("near"), F.col("pairs.far").alias("far")))


def similarity_of(movie: Column) -> Column:
    """The similarity of a movie in ``near``, in a row of ``neighbours``; null if it is not there."""
    return -F.get("far", (F.array_position("near", movie) - 1).cast("int"))


def recommendation_coverage(top: DataFrame, movie_factors: DataFrame, movies: DataFrame) -> DataFrame:
    """Users with a list, distinct recommended movies, candidates and coverage.

    The lists and the candidate ids are stacked into one input so a single
    aggregation counts all three.
    """
    lists = top.select("uid", "rid", F.lit(None).cast("long").alias("cand"))
    cands = candidate_movies(movie_factors, movies).select(
        F.lit(None).cast("long").alias("uid"), F.lit(None).cast("long").alias("rid"), F.col("id").alias("cand"))
    counts = lists.unionByName(cands).agg(
        F.countDistinct("uid").alias("users"), F.countDistinct("rid").alias("recommended"),
        F.count("cand").alias("candidates"))
    return counts.select(
        F.col("users").cast("bigint"), F.col("recommended").cast("bigint"), F.col("candidates").cast("bigint"),
        F.try_divide(F.col("recommended").cast("double"), F.col("candidates")).alias("coverage"))


# Reference SQL (DuckDB) over views named like the input tables.

PREDICT_RATINGS_SQL = """
SELECT p.uid, p.mid, list_dot_product(u.features, m.features) AS prediction
FROM (SELECT DISTINCT uid, mid FROM ratings) p
JOIN user_factors u ON u.id = p.uid JOIN movie_factors m ON m.id = p.mid
"""

PREDICTION_ERRORS_SQL = """
SELECT r.uid, r.mid, r.score, list_dot_product(u.features, m.features) AS prediction,
       r.score - list_dot_product(u.features, m.features) AS err
FROM ratings r JOIN user_factors u ON u.id = r.uid JOIN movie_factors m ON m.id = r.mid
WHERE r.score IS NOT NULL
"""

RMSE_OF_FACTORS_SQL = f"SELECT sqrt(avg(err * err)) AS rmse, count(*) AS n FROM ({PREDICTION_ERRORS_SQL})"

_CANDIDATES_SQL = f"SELECT * FROM movie_factors WHERE id IN (SELECT mid FROM ({LOAD_MOVIES_SQL}))"
_USERS_SQL = "SELECT * FROM user_factors WHERE id IN (SELECT uid FROM ratings)"

USER_TOP_RECS_SQL = f"""
SELECT uid, rid, r, rank FROM (
  SELECT u.id AS uid, m.id AS rid, list_dot_product(u.features, m.features) AS r,
         CAST(row_number() OVER (PARTITION BY u.id ORDER BY list_dot_product(u.features, m.features) DESC, m.id) AS INT) AS rank
  FROM ({_USERS_SQL}) u, ({_CANDIDATES_SQL}) m) WHERE rank <= 20
"""

USER_TOP_RECS_UNSEEN_SQL = f"""
SELECT uid, rid, r, rank FROM (
  SELECT u.id AS uid, m.id AS rid, list_dot_product(u.features, m.features) AS r,
         CAST(row_number() OVER (PARTITION BY u.id ORDER BY list_dot_product(u.features, m.features) DESC, m.id) AS INT) AS rank
  FROM ({_USERS_SQL}) u, ({_CANDIDATES_SQL}) m
  WHERE NOT EXISTS (SELECT 1 FROM ratings s WHERE s.uid = u.id AND s.mid = m.id)) WHERE rank <= 20
"""

USER_RECS_LISTS_SQL = f"""
SELECT uid, list({{'rid': rid, 'r': r}} ORDER BY rank) AS recs FROM ({USER_TOP_RECS_SQL}) GROUP BY uid
"""

ITEM_SIMILARITY_SQL = """
SELECT a.id AS mid, b.id AS rid,
       list_dot_product(a.features, b.features)
         / (sqrt(list_dot_product(a.features, a.features)) * sqrt(list_dot_product(b.features, b.features))) AS sim
FROM movie_factors a, movie_factors b
WHERE a.id <> b.id AND list_dot_product(a.features, a.features) > 0 AND list_dot_product(b.features, b.features) > 0
  AND list_dot_product(a.features, b.features)
        / (sqrt(list_dot_product(a.features, a.features)) * sqrt(list_dot_product(b.features, b.features))) > 0.6
"""

MOVIE_NEIGHBOUR_LISTS_SQL = f"""
SELECT mid, list({{'rid': rid, 'r': sim}} ORDER BY sim DESC, rid) AS recs FROM ({ITEM_SIMILARITY_SQL}) GROUP BY mid
"""

RECOMMENDATION_COVERAGE_SQL = f"""
SELECT (SELECT count(DISTINCT uid) FROM ({USER_TOP_RECS_SQL})) AS users,
       (SELECT count(DISTINCT rid) FROM ({USER_TOP_RECS_SQL})) AS recommended,
       (SELECT count(*) FROM ({_CANDIDATES_SQL})) AS candidates,
       (SELECT count(DISTINCT rid) FROM ({USER_TOP_RECS_SQL}))::DOUBLE
         / nullif((SELECT count(*) FROM ({_CANDIDATES_SQL})), 0) AS coverage
"""
