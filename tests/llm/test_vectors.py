"""Whitening, hard negatives and nearest neighbours against NumPy, with odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.llm import hyperplane_tree, queries
from reelrank.llm.hard_negatives import hard_negatives
from reelrank.llm.permutation_index import build_index, nearest_rows
from reelrank.llm.whitening import whiten

SCHEMA = "vec_id long, vec array<double>, label int, id string, shard string"
#: Rows that take no part: no vector, a gap in it, not a number, infinite, another length, none at all.
UNUSABLE = [None, [1.0, None, 2.0, 1.0], [1.0, float("nan"), 2.0, 1.0], [float("inf"), 1.0, 2.0, 1.0], [1.0], []]


def table(spark, vectors, labels=None, first=0):
    """Vectors under running ids, with columns whose names the operators use themselves."""
    rows = [(first + i, None if v is None else [None if x is None else float(x) for x in v],
             None if labels is None else labels[i], "x", "y") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA)


def clustered(count, dims=4, seed=5):
    """Whole-number vectors in ten groups, with repeated ones and zero vectors."""
    rng = np.random.default_rng(seed)
    x = np.floor(rng.normal(0, 60, (10, dims))[rng.integers(0, 10, count)] + rng.normal(0, 9, (count, dims)))
    x[::17] = x[3]
    x[5::50] = 0
    return x


def test_whitening_matches_an_eigendecomposition(spark):
    x = clustered(300) * [1, 5, 1, 1000] + 100_000
    odd = table(spark, UNUSABLE, first=1000)
    got = whiten(table(spark, x).unionAll(odd), components=3).toPandas()
    variances, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ vectors[:, ::-1][:, :3] / np.sqrt(variances[::-1][:3])
    found = got.pivot(index="id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.abs(found), np.abs(want), atol=1e-8)
    assert np.allclose(got.explained[:3], (variances[::-1] / variances.sum())[:3], rtol=1e-9)
    assert got.identity_error.max() < 1e-9
    deviations = got[got.component == 1].set_index("id").deviation
    assert [deviations[i] for i in range(300)] == [int(d) for d in ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1)]


def test_whitening_without_variance(spark):
    flat = whiten(table(spark, [[1, 2, 7, 4], [3, 2, 7, 4], [5, 2, 7, 4]]), components=2).toPandas()
    second = flat[flat.component == 2]
    assert len(flat) == 6 and second.whitened.isna().all() and (second.explained == 0).all()
    assert np.allclose(sorted(flat[flat.component == 1].whitened), [-1.5**0.5, 0, 1.5**0.5])
    assert whiten(table(spark, UNUSABLE[:4])).isEmpty()
    alone = whiten(table(spark, [[1, 2, 3, 4]]), components=1).first()
    assert alone["n"] == 1 and alone["deviation"] == 0 and alone["whitened"] is None


def mined(x, labels, anchors):
    """Brute force: all positives and negatives of each anchor, in order."""
    ids, found = np.arange(len(x)), []
    for a in anchors:
        scores = (x @ x[a]).astype(int)
        order = [i for i in np.lexsort((ids, -scores)) if i != a and labels[i] is not None]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            window = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            found += [(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(window[:3], 1)]
    return found


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hyperplane_tree, "LEAF_ROWS", 16)
    monkeypatch.setattr(hyperplane_tree, "FANOUT", 4)
    x = clustered(700)
    labels = [None if i % 31 == 0 else int(n) for i, n in enumerate(np.random.default_rng(1).integers(0, 4, len(x)))]
    odd = table(spark, UNUSABLE, [1] * len(UNUSABLE), first=1000)
    got = hard_negatives(table(spark, x, labels).unionAll(odd), F.col("id") % 10 == 0).collect()
    anchors = [a for a in range(0, len(x), 10) if labels[a] is not None]
    assert sorted(map(tuple, got)) == sorted(mined(x, labels, anchors))
    assert hard_negatives(table(spark, [], []), F.col("id") % 10 == 0).isEmpty()
    assert hard_negatives(table(spark, [[1, 2]], [1]), F.col("id") == 0).isEmpty()


def test_tree_leaves_out_subtrees_that_cannot_match(spark, monkeypatch):
    monkeypatch.setattr(hyperplane_tree, "LEAF_ROWS", 16)
    monkeypatch.setattr(hyperplane_tree, "FANOUT", 4)
    x = clustered(600)
    tree = hyperplane_tree.build_tree(table(spark, x, [0] * len(x)).select(F.col("vec_id").alias("id"), "label", "vec")).tree
    low, high = tree.bounds(x[:50])
    leaf, scores = tree.descend(x), x[:50] @ x.T
    for i in range(tree.leaves):
        inside = scores[:, leaf == i]
        assert (inside >= low[:, [i]]).all() and (inside <= high[:, [i]]).all()
    best = scores.max(axis=1)[:, None]
    assert (high < best / 2).mean() > 0.2


def test_nearest_rows_match_brute_force(spark):
    x = clustered(900, dims=6) / 7
    got = nearest_rows(table(spark, x).unionAll(table(spark, UNUSABLE, first=2000)), F.col("id") % 50 == 0, k=10).toPandas()
    live = np.flatnonzero(x.any(axis=1))
    for q in [i for i in live if i % 50 == 0]:
        others = live[live != q]
        apart = np.sqrt(((x[others] - x[q]) ** 2).sum(axis=1))
        first = np.lexsort((others, apart))[:10]
        mine = got[got.query_id == q].sort_values("rank")
        assert list(mine.id) == list(others[first]) and np.allclose(mine.distance, apart[first], rtol=1e-12, atol=0)
    assert set(got.query_id) == {i for i in live if i % 50 == 0}


def test_nearest_rows_of_few_and_no_rows(spark):
    few = nearest_rows(table(spark, [[1, 0], [3, 0], [0, 0]]), F.col("id") >= 0)
    assert sorted(map(tuple, few.collect())) == [(0, 1, 1, 2.0), (1, 1, 0, 2.0)]
    assert nearest_rows(table(spark, []), F.col("id") >= 0).isEmpty()
    repeated = table(spark, [[1, 0], [3, 0]])
    assert nearest_rows(repeated.unionAll(repeated), F.col("id") == 0).count() == 2


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_recall_on_all_embeddings(spark, data_root, folder):
    """At least nine of ten true neighbours are found, over every stored embedding."""
    index = build_index(spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet"), vec_col="embedding")
    rows = sorted((r["id"], r["vec"]) for r in index.rows.select("id", "vec").collect())
    ids, x = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    found = queries.nearest_vectors(spark, f"{data_root}/{folder}").toPandas()
    hits = []
    for q in ids[ids % 100 == 0]:
        apart = ((x - x[ids == q][0]) ** 2).sum(axis=1)
        true = [i for i in ids[np.argsort(apart, kind="stable")] if i != q][:10]
        hits.append(len(set(true) & set(found[found.query_id == q].vec_id)) / 10)
    assert np.mean(hits) >= 0.9
