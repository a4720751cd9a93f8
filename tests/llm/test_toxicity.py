"""Toxicity on made-up insults: held-out sentences, disguised spellings and odd texts."""

import random

import pytest

from reelrank.llm.toxicity import ToxicityClassifier

INSULTS = ["blorfhead", "snagwit", "gruntlump", "dimplock", "mudbrain"]  # invented for the test


def _sentences(count, seed):
    rng = random.Random(seed)
    syllables = ["ta", "ri", "mo", "sel", "van", "ku", "len", "por", "shi", "ne"]
    clean = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(400)]
    rows = []
    for i in range(count):
        words = rng.choices(clean, k=rng.randint(5, 60))
        if i % 3 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((" ".join(words), int(i % 3 == 0)))
    return rows


@pytest.fixture(scope="module")
def model():
    return ToxicityClassifier(_sentences(600, 6))


def test_held_out_sentences(model):
    texts, labels = zip(*_sentences(300, 7))
    right = sum((score >= 0.5) == label for score, label in zip(model(texts), labels))
    assert right >= 0.97 * len(texts)


@pytest.mark.parametrize("insult", ["b.l.o.r.f.h.e.a.d", "s n a g w i t", "(b-l-o-r-f-h-e-a-d)", "SNAGWIT", "gruntxlump", "mudbra1n", "dimmplockk"])
def test_disguised_insults(model, insult):
    plain, disguised = model(["tari moselvan kulen porshi", f"tari moselvan {insult} kulen porshi"])
    assert plain < 0.5 <= disguised


def _taught(insults, clean, count=300):
    rng = random.Random(8)
    rows = []
    for i in range(count):
        words = rng.choices(clean, k=rng.randint(5, 40))
        if i % 3 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        rows.append((" ".join(words), int(i % 3 == 0)))
    return ToxicityClassifier(rows)


def test_other_alphabets():
    clean = ["река", "город", "небо", "вечер", "письмо", "дорога", "окно", "чтение"]
    model = _taught(["блорфун", "снагвит"], clean)  # invented for the test
    plain, toxic, capital = model(["река город небо", "река снагвит небо", "ГОРОД БЛОРФУН"])
    assert plain < 0.5 <= min(toxic, capital)


def test_harmless_stem_of_an_insult():
    clean = ["mosel", "tari", "kulen", "snagru", "porshi", "vanne"]
    model = _taught(["snagruwit", "snagrupol", "snagrufen"], clean)  # invented for the test
    stem, insult = model(["tari snagru, kulen", "tari snagrupol, kulen"])
    assert stem < 0.5 <= insult


def test_odd_texts(model):
    scores = model([None, "", " \n", "é" * 100_000, "tari " * 100_000 + "snagwit", "\x00"])
    assert all(0 <= s <= 1 for s in scores)
    assert scores[0] == scores[1] == scores[2] < 0.5 <= scores[4]
    assert list(ToxicityClassifier([])(["x", None])) == [0, 0]
    assert list(ToxicityClassifier([("tari", 0)])(["x"])) == [0]
