"""Item search against plain dynamic programming, and its defined cases."""

import random

from reelrank.llm import decontamination
from reelrank.llm.decontamination import ItemFinder, find_items, least_distance, without_items

# Made-up sentences for the tests.
ITEM = "which river flows past the old mill before it reaches the northern harbour"
OTHER = "name the three metals that the smith mixed into the bell of the tower"


def _plain_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def _edited(text, edits, rng):
    text = list(text)
    for _ in range(edits):
        at = rng.randrange(len(text))
        text[at:at + rng.randint(0, 1)] = rng.choice(["", "q", "zz"[:1]])
    return "".join(text)


def test_distance_matches_dynamic_programming():
    rng = random.Random(1)
    for _ in range(300):
        pattern = "".join(rng.choices("abc", k=rng.randint(1, 70)))
        text = "".join(rng.choices("abc", k=rng.randint(0, 90)))
        assert least_distance(pattern, text) == _plain_distance(pattern, text)


def test_finder_finds_exactly_what_lies_within_the_budget():
    rng = random.Random(2)
    finder = ItemFinder([(1, ITEM), (2, OTHER)], edits=0.08)
    for edits in range(0, 10):
        for _ in range(15):
            text = f"some words before {_edited(ITEM, edits, rng)} and others after"
            expected = {n: d for n, item in enumerate((ITEM, OTHER))
                        if (d := _plain_distance(item, text)) <= int(len(item) * 0.08)}
            assert finder(text) == expected


def test_documents_with_odd_rows(spark):
    long_text = "filler " * 50_000 + ITEM.upper().replace(" ", "\n ") + " filler" * 50_000
    documents = spark.createDataFrame(
        [(1, None, "a"), (2, "", "a"), (3, long_text, "a"), (4, ITEM, "a"), (4, ITEM, "a"), (None, OTHER, None),
         (6, "nothing to see", "a")], "doc_id long, text string, item string")
    items = spark.createDataFrame([("x", ITEM), ("y", OTHER), ("z", None), ("s", "to see"), ("e", "")],
                                  "item_id string, text string")
    found = sorted(map(tuple, find_items(documents, items).collect()), key=str)
    assert found == sorted([(3, "x", 0), (4, "x", 0), (4, "x", 0), (None, "y", 0), (6, "s", 0)], key=str)
    clean = without_items(documents, items)
    assert clean.columns == documents.columns
    assert sorted(r.doc_id for r in clean.collect()) == [1, 2, 6]  # a short item alone removes nothing
    strict = without_items(documents, items, least_chars=1)
    assert sorted(r.doc_id for r in strict.collect()) == [1, 2]


def test_short_items_match_word_for_word():
    finder = ItemFinder([(1, "red fox"), (2, "7")], edits=0.5)
    assert finder("A Red  fox, once") == {0: 0}
    assert finder("red foxes and 17 tired foxes") == {}
    assert finder("tired fox red fox 7") == {0: 0, 1: 0}


def test_items_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 10)
    documents = spark.createDataFrame([(1, ITEM), (2, OTHER), (3, f"{ITEM} {OTHER}")], "doc_id long, text string")
    items = spark.createDataFrame([("x", ITEM), ("y", OTHER)], "item_id string, text string")
    assert sorted(map(tuple, find_items(documents, items).collect())) == [
        (1, "x", 0), (2, "y", 0), (3, "x", 0), (3, "y", 0)]


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, ITEM)], "doc_id long, text string")
    items = spark.createDataFrame([("x", ITEM)], "item_id string, text string")
    assert find_items(documents.limit(0), items).count() == 0
    assert find_items(documents, items.limit(0)).count() == 0
    assert without_items(documents, items.limit(0)).count() == 1
