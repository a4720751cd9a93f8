"""Line deduplication against a plain loop over all lines."""

import random
from collections import defaultdict

from reelrank.llm.line_dedup import without_repeated_lines

SCHEMA = "doc_id long, text string, n_lines string, pos int"


def _key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\f\r"))


def _plain(rows, min_chars, min_docs):
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(_key(line)) >= min_chars:
                holders[_key(line)].add(i)
    result = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(_key(x), ())) < min_docs or max(holders[_key(x)]) == i]
        result.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(result)


def test_matches_plain_loop(spark):
    rng = random.Random(5)
    lines = [f"Line number {i} is Öfter long enough to count" for i in range(12)] + ["short", "", " \t", "x" * 39, "y" * 40]
    rows = []
    for i in range(60):
        own = [rng.choice([" ", "", "\t"]) + rng.choice([str, str.upper])(x) + rng.choice(["", "\r"])
               for x in rng.choices(lines, k=rng.choice([1, 3, 8, 200]))]
        rows.append((i, "\n".join(own)))
    rows += [(100, None), (101, ""), (102, "\n"), (103, "\n".join([lines[0]] * 70_000))]
    documents = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    found = without_repeated_lines(documents, 40, 5)
    assert sorted(found.columns) == sorted([*documents.columns, "n_dropped"])
    assert sorted(map(tuple, found.select("doc_id", "n_lines", "n_dropped", "text").collect())) == _plain(rows, 40, 5)


def test_repeated_and_missing_ids(spark):
    line = "a line that is long enough to be counted here"
    same = spark.createDataFrame([(1, line, "x", 1)] * 9, SCHEMA)
    assert {r.n_dropped for r in without_repeated_lines(same, 40, 5).collect()} == {0}  # one document
    no_ids = spark.createDataFrame([(None, f"{line}\n{i}", "x", 1) for i in range(6)], SCHEMA)
    assert sorted(r.n_dropped for r in without_repeated_lines(no_ids, 40, 5).collect()) == [0, 1, 1, 1, 1, 1]


def test_empty_table(spark):
    assert without_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
