"""The shingle join against a comparison of all pairs."""

import random
import re

from reelrank.llm.line_dedup import without_repeated_lines
from reelrank.llm.shingle_join import one_of_each_group, similar_documents


def _shingles(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def _plain(rows):
    """{id: (set size, smallest reachable id)} by comparing every pair."""
    sets = {i: _shingles(t) for i, t in rows}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if label[a] < label[b] and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    label[b], changed = label[a], True
    return {i: (len(s), label[i]) for i, s in sets.items()}


def _corpus():
    """Invented texts: copies, edited copies, chains of edits and a passage that many share."""
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)]
    shared = rng.choices(vocabulary, k=30)
    texts = []
    for base in range(12):
        words = rng.choices(vocabulary, k=rng.randint(4, 150))
        for _ in range(8):
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
    texts += [" ".join(shared + rng.choices(vocabulary, k=rng.randint(0, 30))) for _ in range(60)]
    texts += [None, "", " \n\t", "One", "one", "one two three four", "ONE two\tthree four", "É a b c d", "é a b c d"]
    texts += ["same words again " * 40_000, "same words again " * 40_001]
    rng.shuffle(texts)
    return list(enumerate(texts, 1))


def test_all_links_are_found(spark):
    rows = _corpus()
    documents = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, class string, n int")
    found = {r.id: (r.n_shingles, r.component_id) for r in similar_documents(documents).collect()}
    assert found == _plain(rows)


def test_one_of_each_group_stays(spark):
    rows = _corpus()
    documents = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, class string")
    kept = one_of_each_group(documents)
    assert kept.columns == documents.columns
    largest = {}
    for i, (_, group) in _plain(rows).items():
        largest[group] = max(i, largest.get(group, i))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(largest.values())


def test_a_repeated_line_survives_line_and_document_deduplication(spark):
    line = "this long line is repeated in every one of the documents"
    rows = [(i, " ".join(f"w{i // 2}x{j}" for j in range(200)) + "\n" + line) for i in range(2, 12)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept = one_of_each_group(without_repeated_lines(documents).select("doc_id", "text")).collect()
    assert len(kept) == 5 and [r.doc_id for r in kept if line in r.text] == [11]


def test_repeated_and_missing_ids(spark):
    text = "six words are in this text"
    documents = spark.createDataFrame([(5, text), (5, text), (3, text), (None, text), (9, "other")],
                                      "doc_id long, text string")
    found = sorted((r.id or 0, r.component_id) for r in similar_documents(documents).collect())
    assert found == [(0, 3), (3, 3), (5, 3), (5, 3), (9, 9)]
    assert sorted(str(r.doc_id) for r in one_of_each_group(documents).collect()) == ["5", "9", "None"]


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert similar_documents(documents).count() == 0
    assert one_of_each_group(documents).count() == 0
