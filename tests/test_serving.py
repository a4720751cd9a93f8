"""Fresh user vectors, served lists and list quality on small made-up tables."""

import math

import numpy as np

from reelrank.operators.fold_in import fold_in_users
from reelrank.operators.text_neighbours import cold_start_neighbours, new_movie_vectors
from reelrank.plans import jobs
from reelrank.sources.store import KeyedTable
from reelrank.sources.tables import FACTORS_SCHEMA, RATINGS_SCHEMA

PAIRS, RECS = "uid long, mid long", "uid long, recs array<struct<rid:bigint,r:double>>"


def test_new_vectors_solve_the_least_squares_problem(spark):
    rng = np.random.default_rng(2)
    movies = {m: rng.normal(size=3) for m in range(40)}
    movies[5] = np.zeros(3)
    rows = [(1, 7, 4.0)]  # one rating
    rows += [(2, int(m), float(s)) for m, s in zip(rng.integers(0, 40, 5000), rng.integers(1, 6, 5000))]  # many, repeated
    rows += [(3, 5, 2.0), (3, 5, 2.0)]  # only a movie whose vector is zero
    rows += [(4, 99, 5.0), (5, 1, None), (2, 99, 1.0)]  # no vector, no score
    factors = spark.createDataFrame([(m, v.tolist()) for m, v in movies.items()], FACTORS_SCHEMA)
    got = {r["id"]: r for r in fold_in_users(spark.createDataFrame(rows, "uid long, mid long, score double"), factors).collect()}
    assert set(got) == {1, 2, 3}
    for uid in got:
        mine = [(movies[m], s) for u, m, s in rows if u == uid and m in movies and s is not None]
        v, s = np.array([v for v, _ in mine]), np.array([s for _, s in mine])
        want = np.linalg.solve(v.T @ v + 0.01 * len(s) * np.eye(3), v.T @ s)
        assert got[uid]["n"] == len(s) and np.allclose(got[uid]["features"], want)


def test_new_vectors_are_the_same_from_several_blocks_of_movies(spark):
    rng = np.random.default_rng(3)
    factors = spark.createDataFrame([(m, rng.normal(size=4).tolist()) for m in range(50)], FACTORS_SCHEMA)
    rows = [(u, int(m), float(m % 5)) for u in range(20) for m in rng.integers(0, 50, 30)]
    triples = spark.createDataFrame(rows, "uid long, mid long, score double")
    whole, parts = ({r["id"]: (r["n"], r["features"]) for r in fold_in_users(triples, factors, **size).collect()}
                    for size in ({}, {"movie_block_size": 9}))
    assert len(whole) == 20 and whole.keys() == parts.keys()
    assert all(whole[u][0] == parts[u][0] == 30 and np.allclose(whole[u][1], parts[u][1]) for u in whole)


def test_ratings_are_added_up_without_their_vectors(spark):
    factors = spark.createDataFrame([(m, [1.0, float(m)]) for m in range(9)], FACTORS_SCHEMA)
    triples = spark.createDataFrame([(1, 2, 3.0)], "uid long, mid long, score double")
    assert "Join" not in fold_in_users(triples, factors)._jdf.queryExecution().optimizedPlan().toString()


def test_fold_in_leaves_other_users_alone(spark, scratch):
    stored = KeyedTable(spark, f"{scratch}/users", "id")
    stored.put(spark.createDataFrame([(1, [9.0, 9.0]), (2, [8.0, 8.0])], FACTORS_SCHEMA), "trained", whole=True)
    ratings = spark.createDataFrame([(1, 10, 4.0, 1), (2, 10, 4.0, 1)], RATINGS_SCHEMA)
    events = spark.createDataFrame([(1, 11, 2.0, 5), (3, 10, 1.0, 5)], RATINGS_SCHEMA)
    movies = spark.createDataFrame([(10,), (10,), (12,)], "mid long")
    factors = spark.createDataFrame([(10, [1.0, 0.0]), (11, [0.0, 1.0])], FACTORS_SCHEMA)
    top = jobs.fold_in_users_job(ratings, events, movies, factors, stored).collect()
    vectors = {r["id"]: r["features"] for r in stored.read().collect()}
    assert vectors[2] == [8.0, 8.0]
    assert np.allclose(vectors[1], [4 / 1.02, 2 / 1.02]) and np.allclose(vectors[3], [1 / 1.01, 0])
    assert sorted((r.uid, r.rid, r["rank"]) for r in top) == [(1, 10, 1), (3, 10, 1)]


def test_neighbours_of_new_movies(spark):
    fields = "name string, descri string, genres string, actors string, directors string, tags string"
    docs = spark.createDataFrame([
        (1, "ΟΔΟΣ", "the sea", "", "", "", None), (2, "οδοσ", "the SEA!", "", "", "", None),
        (3, "stone", "the the the", "", "", "", "sea|top"), (4, "the", "", "", "", "", None), (5, "", "", "", "", "", None)],
        f"mid long, {fields}")
    ratings = spark.createDataFrame([(9, m, 1.0, 1) for m in (2, 3, 4)], RATINGS_SCHEMA)
    got = cold_start_neighbours(docs, ratings).collect()
    assert [(r.mid, r.rid, r["rank"]) for r in sorted(got, key=lambda r: r["rank"])] == [(1, 2, 1), (1, 4, 2), (1, 3, 3)]
    assert math.isclose(max(r.sim for r in got), 1.0)
    factors = spark.createDataFrame([(2, [1.0, 0.0]), (3, [0.0, 1.0])], FACTORS_SCHEMA)
    sims = {r.rid: r.sim for r in got}
    vector = new_movie_vectors(spark.createDataFrame(got), factors).first()
    assert np.allclose(vector["features"], np.array([sims[2], sims[3]]) / (sims[2] + sims[3]))


def test_full_refresh_from_text_files(spark, scratch):
    lines = {"movies": "1^A^^^^^^Drama^^\n2^B^^^^^^Crime^^\rbroken\r\n", "ratings": "1,1,4.0,5\n1,2,2,6\n2,1,3.5,9\nx", "tags": "1,1,fine,3\r\n"}
    for name, text in lines.items():
        with open(f"{scratch}/{name}.txt", "w", newline="") as out:
            out.write(text)
    schema = "topic string, partition int, offset long, timestamp timestamp, key string, value string"
    spark.createDataFrame([("log", 0, 1, None, None, "abc:2|2|5.0|10")], schema).write.parquet(f"{scratch}/log")
    spark.createDataFrame([(7, 1, 3.0, 1)], "uid long, mid long, score double, age int").write.parquet(f"{scratch}/cached")

    def refresh():
        return sorted(map(tuple, jobs.full_refresh_job(
            spark, *(f"{scratch}/{name}.txt" for name in lines), spark.readStream.schema(schema).parquet(f"{scratch}/log"),
            spark.readStream.schema("uid long, mid long, score double, age int").parquet(f"{scratch}/cached"),
            f"{scratch}/store").collect()))

    manifest = refresh()
    assert manifest == sorted({"movies": 2, "ratings": 3, "tags": 1, "search_documents": 2, "rejected": 2, "rate_more_movies": 2,
                               "rate_more_recently_movies": 2, "average_movies": 2, "genres_top_movies": 2, "user_recs": 2,
                               "stream_recs": 1}.items())
    assert refresh() == manifest
