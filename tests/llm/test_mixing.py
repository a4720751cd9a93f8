"""Source mixing: targets by a plain rule, words taken near them, and its defined cases."""

import random
import re

import pytest

from reelrank.llm.mixing import mix_sources, mixed_documents

SCHEMA = "doc_id long, text string, source string, copies string, size int"


def _plain_targets(sizes, weights, share, most):
    """Fill the sources by weight; whoever is full leaves, and the rest share again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, targets, budget = set(order), {}, share * sum(sizes.values())
    while left:
        rate = budget / sum(weight[s] for s in left)
        full = {s for s in left if weight[s] * rate > most * sizes[s]}
        if not full:
            return targets | {s: weight[s] * rate for s in left}
        for s in full:
            targets[s] = most * sizes[s]
            budget -= targets[s]
        left -= full
    return targets


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(3)
    sources = ["web"] * 60 + ["books", "Éa", None] * 8 + ["tiny"]
    rows = [(i, " ".join(["wörd"] * rng.randint(1, 80)), s, "x", 1) for i, s in enumerate(sources)]
    rows += [(900, None, "web", "x", 1), (901, "", None, "x", 1), (902, " \t\n", "books", "x", 1)]
    rows += [rows[0], rows[0], (None, "no id here", "web", "x", 1), (7, "another text with a known id", "books", "x", 1)]
    return spark.createDataFrame(rows, SCHEMA)


def test_targets_and_words_taken(documents):
    rows = documents.collect()
    sizes = {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
    expected = _plain_targets(sizes, (3, 1, 2), 1.5, 2.0)
    mixed = mix_sources(documents, weights=(3, 1, 2), share=1.5, most=2.0).collect()
    assert len(mixed) == len(rows)
    taken = {}
    for r in mixed:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(expected[r.source])
        assert 0 <= r.copies <= 2 and 0 <= r.rate <= 2
        taken[r.source] = taken.get(r.source, 0) + r["size"] * r.copies
    for source, words in taken.items():
        assert abs(words - expected[source]) <= 80  # the longest document


def test_reruns_and_other_partitions_agree(documents):
    first = mix_sources(documents).select("id", "body", "copies")
    again = mix_sources(documents.repartition(5)).select("id", "body", "copies")
    assert first.exceptAll(again).isEmpty() and again.exceptAll(first).isEmpty()


def test_mixed_documents_keep_their_columns(documents):
    mixed = mixed_documents(documents)
    assert sorted(mixed.columns) == sorted(documents.columns)
    assert {r.copies for r in mixed.collect()} <= {1, 2}


def test_empty_table_and_no_words(spark, documents):
    assert mix_sources(documents.limit(0)).count() == 0
    wordless = spark.createDataFrame([(1, None, "a", "x", 1), (2, "", None, "x", 1)], SCHEMA)
    assert [(r["size"], r.copies) for r in mix_sources(wordless).collect()] == [(0, 1), (0, 1)]
