"""The compression classifier on made-up good and bad texts, and odd rows through Spark."""

import random

import numpy as np
import pytest

from reelrank.llm.quality import CompressionClassifier, good_texts, score_texts


def _texts(count, seed):
    """Invented prose, and invented listings of offers and codes."""
    rng = random.Random(seed)
    prose = "the of a river house walked slowly toward evening light and they spoke about work while rain fell".split()
    junk = "BUY now!!! $$$ click 00 free>> win|| deal## code-77 best** offer 4u".split()
    return [(" ".join(rng.choices(junk if i % 2 else prose, k=rng.randint(20, 200))), 1 - i % 2) for i in range(count)]


@pytest.fixture(scope="module")
def model():
    rows = _texts(400, 8)
    random.Random(0).shuffle(rows)
    return CompressionClassifier(rows)


def test_held_out_texts(model):
    texts, labels = zip(*_texts(200, 9))
    assert np.mean((model(texts) >= 0.5) == np.array(labels)) >= 0.97


def test_long_texts_are_judged_like_short_ones():
    """Invented words, so many that a text repeats few of its own."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnoprstuvw", k=7)) for _ in range(4000)]
    prose, junk = words[:2000], words[2000:]

    def text(good, size):
        return " ".join(rng.choices(prose if good else junk, k=size))

    labels = [i % 2 for i in range(40)]
    short = CompressionClassifier([(text(i // 2 % 2, rng.randint(100, 300)), i // 2 % 2) for i in range(800)])
    assert list(short([text(y, 200) for y in labels]) >= 0.5) == labels
    assert list(short([text(y, 40_000) for y in labels]) >= 0.5) == labels


def test_odd_rows(spark, model):
    rows = [(1, None, "a"), (2, "", "a"), (None, "the river " * 100_000, "a"), (4, "BUY now!!! $$$ click", None), (4, "x", "a")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score string")
    scored = score_texts(documents, model, ["doc_id"]).collect()
    assert len(scored) == 5 and all(0 <= r.score <= 1 for r in scored)
    kept = good_texts(documents, model, 0.0)
    assert kept.columns == documents.columns and kept.count() == 5
    assert good_texts(documents, model, 1.1).count() == 0
    assert score_texts(documents.limit(0), model, ["doc_id"]).count() == 0


def test_without_labels_of_both_kinds():
    assert list(CompressionClassifier([])(["x", None])) == [0.5, 0.5]
    assert list(CompressionClassifier([("x", 1)] * 20)(["x"])) == [1.0]
