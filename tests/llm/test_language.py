"""Segmentation sums against plain recursion, held-out texts, and odd rows."""

import random
import time
from functools import cache

import numpy as np
import pytest

from reelrank.llm.language import LanguageModel, identify_languages, read_pieces

# Common words of each language, so that the made-up texts look like it.
WORDS = {
    "de": "der die und nicht ein Haus gehen über schön Straße wir haben heute keine Zeit".split(),
    "en": "the and not a house going over nice street we have today no time with".split(),
    "fr": "le la et ne pas une maison aller très belle rue nous avons aujourd'hui temps".split(),
}


def _texts(count, seed):
    rng = random.Random(seed)
    return [(" ".join(rng.choices(words, k=rng.randint(6, 40))), name) for name, words in WORDS.items() for _ in range(count)]


@pytest.fixture(scope="module")
def model():
    return LanguageModel(_texts(60, 10), read_pieces())


def test_sums_over_all_segmentations():
    pieces = sorted({bytes([b]) for b in range(256)} | {b" a", b"ab", b" ab", b"ba", b"abab", b" abab"})
    model = LanguageModel([("abab ab a ba", "x"), ("ba ba bb", "y")], pieces)

    def chance(word, language):
        @cache
        def upto(end):
            return 1.0 if end == 0 else sum(
                upto(end - len(p)) * model.chances[i, language] for i, p in enumerate(pieces)
                if len(p) <= end and word[end - len(p):end] == p)
        return upto(len(word))

    for text in ("ab", "abab ba", "bbab a a", "ab" * 40, "bb" * 30 + "abab" * 9 + "c" * 50 + "ab bba"):
        expected = [sum(np.log(chance(b" " + w.encode(), k)) for w in text.split()) for k in (0, 1)]
        assert model.log_chances([text])[0] == pytest.approx(expected)


def test_held_out_texts(model):
    texts, languages = zip(*_texts(40, 11))
    found, scores = model(texts)
    assert np.mean([a == b for a, b in zip(found, languages)]) >= 0.98
    assert all(0 <= s <= 1 for s in scores)


def test_long_texts_without_spaces(model):
    """Ten thousand Chinese characters, made up of common ones, take no longer than other texts."""
    text = "".join(random.Random(3).choices("的一是在不了有和人这中大为上个国我以要他", k=10_000))
    started = time.process_time()
    whole = model.log_chances([text])
    assert time.process_time() - started < 1
    assert np.isfinite(whole).all()


def test_odd_rows(spark, model):
    rows = [(1, None, "a"), (2, "", "a"), (3, "123 ... 4_5", "a"), (None, "der die und " * 60_000, None), (5, "the and" + "x" * 30_000, "a")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang_pred string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(documents, model, ["doc_id"]).collect()}
    assert found[1] == found[2] == found[3] == ("und", 0.0)
    assert found[None][0] == "de" and found[5][0] in WORDS
    assert identify_languages(documents.limit(0), model, ["doc_id"]).count() == 0


def test_without_labelled_texts():
    assert LanguageModel([], [bytes([b]) for b in range(256)])(["some text"])[0] == ["und"]
