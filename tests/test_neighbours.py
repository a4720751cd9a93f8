"""Lookups among a movie's neighbours, on small made-up similarity tables."""

from reelrank.operators.factors import neighbours
from reelrank.operators.realtime import candidate_evidence, top_unseen_similar


def _near(spark):
    pairs = [(1, rid, 0.95 - rid // 2 / 100) for rid in range(2, 12)] + [(5, 1, 0.9), (5, 7, 0.7), (6, 7, 0.8)]
    return neighbours(spark.createDataFrame(pairs, "mid long, rid long, sim double"))


def test_neighbours_are_one_row_for_each_movie_best_first(spark):
    rows = {r.movie: (r.near, [-x for x in r.far]) for r in _near(spark).collect()}
    assert rows[1][0] == list(range(2, 12)) and rows[5] == ([1, 7], [0.9, 0.7]) and rows[6] == ([7], [0.8])


def test_stored_lists_need_no_grouping(spark):
    pairs = [(1, 2, 0.9), (1, 3, 0.7), (2, 1, 0.9), (3, 1, 0.7)]
    lists = spark.createDataFrame([(1, [(2, 0.9), (3, 0.7)]), (2, [(1, 0.9)]), (3, [(1, 0.7)])],
                                  "mid long, recs array<struct<rid:bigint,r:double>>")
    found = neighbours(lists)
    assert "Aggregate" not in found._jdf.queryExecution().optimizedPlan().toString()
    for of, to in (("mid", "rid"), ("rid", "mid")):
        grouped = neighbours(spark.createDataFrame(pairs, "mid long, rid long, sim double"), of, to)
        assert sorted(found.collect()) == sorted(grouped.collect())


def test_seen_movies_go_before_the_limit(spark):
    newest = spark.createDataFrame([(8, 1), (9, 1), (10, 3)], "uid long, mid long")
    seen = spark.createDataFrame([(8, 2), (8, 2), (8, 4), (8, 99)], "uid long, mid long")
    found = top_unseen_similar(newest, _near(spark), seen, k=2).collect()
    assert sorted((r.uid, r.rank, r.rid, r.sim) for r in found) == [
        (8, 1, 3, 0.94), (8, 2, 5, 0.95 - 0.02), (9, 1, 2, 0.94), (9, 2, 3, 0.94)]


def test_evidence_counts_every_entry_of_a_movie_rated_twice(spark):
    history = spark.createDataFrame([(8, 7, 4.0, 1), (8, 7, 2.0, 2), (8, 1, 5.0, 3), (9, 2, 1.0, 1)],
                                    "uid long, mid long, score double, age int")
    candidates = spark.createDataFrame([(8, 5), (8, 6), (9, 5)], "uid long, rid long")
    found = candidate_evidence(candidates, history, _near(spark)).collect()
    assert sorted((r.uid, r.rid, r.age, r.sim) for r in found) == [
        (8, 5, 1, 0.7), (8, 5, 2, 0.7), (8, 5, 3, 0.9), (8, 6, 1, 0.8), (8, 6, 2, 0.8)]
