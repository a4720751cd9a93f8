"""The corpus pipeline on a small folder: each stage's decisions take effect."""

import os

import corpus_pipeline
from reelrank.llm.common import read_table, staged
from reelrank.llm.line_dedup import keep_bitmaps
from reelrank.llm.shingle_join import similar_documents


def test_stages(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = read_table(spark, folder, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = staged(stage(spark, docs, folder), "stage")
        counts.append(docs.count())
        if name == "source mix":
            assert {r.copies for r in docs.select("copies").distinct().collect()} <= {1, 2}
        else:
            assert docs.columns == columns
            assert docs.select("doc_id").exceptAll(before.select("doc_id")).isEmpty()
        if name == "line dedup":
            assert keep_bitmaps(docs).isEmpty()
        if name == "near copies":
            assert similar_documents(docs).where("id <> component_id").isEmpty()
    assert counts == sorted(counts, reverse=True)
    assert counts[1] < counts[0] and counts[2] == counts[1] and counts[3] < counts[2] and counts[4] < counts[3]
