"""Scores of vector pairs that meet in blocks, against plain NumPy."""

import numpy as np
import pytest

from reelrank.operators import factors
from reelrank.operators.blocks import best_products, block_cosine_lists, block_top_k


def _table(spark, vectors):
    return spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "id long, features array<double>")


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    users, movies = rng.normal(size=(60, 6)), rng.normal(size=(90, 6))
    movies[40:45] = movies[:5]  # equal vectors tie
    return users, movies


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_best_products_without_known_pairs():
    rng = np.random.default_rng(3)
    users, movies = rng.normal(size=(1100, 5)), rng.normal(size=(2500, 5)) * rng.uniform(0, 3, size=(2500, 1))
    known = rng.integers(0, 1100, 9000), rng.integers(0, 2500, 9000)
    row, column, score = best_products(users, movies, 7, *known)
    full = (users[:, None, :] * movies[None]).sum(axis=2)
    full[known] = -np.inf
    best = np.argsort(-full, axis=1, kind="stable")[:, :7]
    assert np.array_equal(row, np.repeat(np.arange(1100), 7))
    assert np.array_equal(column.reshape(-1, 7), best)
    assert np.allclose(score.reshape(-1, 7), np.take_along_axis(full, best, axis=1))


def test_users_with_fewer_unseen_movies_than_wanted(spark, vectors):
    users, movies = (_table(spark, v) for v in vectors)
    seen = spark.range(88).selectExpr("0L AS uid", "id AS rid")
    found = block_top_k(users, movies, 20, seen).where("uid = 0").collect()
    assert sorted(r["rid"] for r in found) == [88, 89]


def test_lists_leave_a_block_in_their_final_order(spark, vectors):
    users, movies = (_table(spark, v) for v in vectors)
    top = factors.top_recs(users, movies, 4)
    assert "Window" not in _plan(top)
    parts = block_top_k(users, movies, 4, user_block_size=25, item_block_size=25)
    assert sorted(map(tuple, top.collect())) == sorted(map(tuple, parts.collect()))


def test_predictions_send_ratings_without_vectors(spark, vectors):
    users, movies = vectors
    ratings = spark.createDataFrame([(1, 2, 4.0), (1, 2, 3.0), (7, 80, None), (7, 500, 1.0)], "uid long, mid long, score double")
    errors = factors.prediction_errors(ratings, _table(spark, users), _table(spark, movies))
    assert "Join" not in _plan(errors)
    found = sorted((r["uid"], r["mid"], r["score"] or 0.0, r["prediction"]) for r in errors.collect())
    expected = [(1, 2, 3.0, users[1] @ movies[2]), (1, 2, 4.0, users[1] @ movies[2]), (7, 80, 0.0, users[7] @ movies[80])]
    assert [f[:3] for f in found] == [e[:3] for e in expected]
    assert np.allclose([f[3] for f in found], [e[3] for e in expected])


@pytest.mark.parametrize("column_block", [1000, 25])
def test_neighbour_lists_are_whole_and_in_order(spark, vectors, column_block):
    movies = vectors[1]
    units = movies / np.linalg.norm(movies, axis=1)[:, None]
    sims = units @ units.T
    expected = {i: [j for j in np.lexsort((np.arange(90), -np.round(sims[i], 9))) if j != i and sims[i, j] > 0.6] for i in range(90)}
    lists = block_cosine_lists(_table(spark, movies), 0.6, 20, column_block)
    assert {r["mid"]: [e["rid"] for e in r["recs"]] for r in lists.collect()} == {i: l for i, l in expected.items() if l}


def test_neighbour_lists_shuffle_no_pairs(spark, vectors):
    assert "collect_list" not in _plan(factors.movie_neighbour_lists(_table(spark, vectors[1])))
