"""Exact deduplication against a plain grouping, over several runs and with clashing digests."""

from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from reelrank.llm.exact_dedup import exact_copies

ROWS = [(1, "a text"), (2, "a text"), (3, "A text"), (4, None), (5, ""), (6, "a text "), (7, "x" * 300_000),
        (8, "x" * 300_000), (9, "é"), (10, "é"), (None, "a text"), (None, "alone")]


def _plain(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    keep = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    return sorted(((i, keep[t or ""], len(groups[t or ""]), i == keep[t or ""], sha256((t or "").encode()).hexdigest())
                   for i, t in rows), key=str)


def _write(spark, rows, path):
    (spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, digest string, size int")
     .write.mode("append").parquet(path))


def test_matches_plain_grouping_as_the_folder_grows(spark, scratch):
    path, root = f"{scratch}/documents", f"{scratch}/state"
    _write(spark, ROWS, path)
    found = exact_copies(spark, path, root)
    assert sorted(map(tuple, found.collect()), key=str) == _plain(ROWS)
    more = [(20, "a text"), (21, "new"), (22, None)]
    _write(spark, more, path)
    found = exact_copies(spark, path, root)
    assert sorted(map(tuple, found.collect()), key=str) == _plain(ROWS + more)


def test_texts_that_share_a_digest_stay_apart(spark, scratch):
    path = f"{scratch}/documents"
    _write(spark, ROWS, path)
    found = exact_copies(spark, path, digest=lambda text: F.substring(F.sha2(text, 256), 1, 0))
    assert sorted((tuple(r)[:4] for r in found.collect()), key=str) == sorted((r[:4] for r in _plain(ROWS)), key=str)


def test_one_row_stays_when_ids_repeat(spark, scratch):
    path = f"{scratch}/documents"
    _write(spark, [(1, "t"), (1, "t"), (1, "t")], path)
    assert sorted(r.kept for r in exact_copies(spark, path).collect()) == [False, False, True]


def test_empty_table(spark, scratch):
    path = f"{scratch}/documents"
    _write(spark, [], path)
    assert exact_copies(spark, path).count() == 0
