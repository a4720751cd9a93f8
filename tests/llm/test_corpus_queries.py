"""The queries over whole corpus tables against plain Python, on a small corpus made up here."""

import hashlib
import re
import zlib

import pytest

from reelrank.llm import queries

SPACES = " \t\n\x0b\f\r"
SHARED = "A line that many of the documents repeat, long enough to count."
TEXTS = [
    None, "", "  ", "one two three four five six seven", "one two three four five six seven", "Ünïcode  words\there",
    *(f"start {i}\n  {SHARED.upper() if i % 2 else SHARED} \nend {i}" for i in range(7)),
    *(f"{SHARED}\n{SHARED}" for _ in range(2)), "short\nshort\nshort", "word " * 3000,
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, ("a", "b", None)[i % 3]) for i, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, i % 2, (i // 2) % 2) for i in range(len(TEXTS))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_exact_copies(spark, corpus):
    groups = {}
    for i, text in enumerate(TEXTS):
        groups.setdefault(text or "", []).append(i)
    want = {(i, max(own), len(own), i == max(own), digest(text)) for text, own in groups.items() for i in own}
    assert {tuple(r) for r in queries.exact_copies(spark, corpus)
            .select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()} == want


def test_repeated_lines(spark, corpus):
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACES))
    lines = [(text or "").split("\n") for text in TEXTS]
    holders = {}
    for i, own in enumerate(lines):
        for line in own:
            holders.setdefault(key(line), set()).add(i)
    want = set()
    for i, own in enumerate(lines):
        kept = [line for line in own if len(key(line)) < 40 or len(holders[key(line)]) < 5 or i == max(holders[key(line)])]
        want.add((i, len(own), len(own) - len(kept), digest("\n".join(kept))))
    assert {tuple(r) for r in queries.repeated_lines(spark, corpus)
            .select("doc_id", "n_lines", "n_dropped", "kept_sha256").collect()} == want


def test_similar_documents(spark, corpus):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    sets, component = [shingles(t) for t in TEXTS], list(range(len(TEXTS)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(component[i], component[j]), min(component[i], component[j])
                component = [new if c == old else c for c in component]
    want = {(i, len(s), component[i]) for i, s in enumerate(sets)}
    assert {tuple(r) for r in queries.similar_documents(spark, corpus).select("doc_id", "n_shingles", "component_id").collect()} == want


def test_mixed_sources(spark, corpus):
    rows = queries.mixed_sources(spark, corpus).collect()
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in enumerate(TEXTS)}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    assert all(0 <= r.taken <= 2 * r["size"] and r.source_size == sum(n for i, n in sizes.items() if i % 3 == r.doc_id % 3) for r in rows)


@pytest.mark.parametrize("query,least", [(queries.quality_scores, 0.3), (queries.toxicity_scores, 0.5)])
def test_scores_and_folds(spark, corpus, query, least):
    rows = query(spark, corpus).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
    for r in rows:
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= least)
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
