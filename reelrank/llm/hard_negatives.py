"""Mine hard negatives: rows of another label that score close to an anchor's positives.

An anchor's positives are the rows of its own label with the highest inner product.
For each of them, the negatives are the best rows of other labels within a window
below the positive's score: near enough to be hard, and far enough not to be the same
thing under another label.  Both searches run on one hyperplane tree, which leaves out
whole subtrees whose inner products cannot fall into a window.

Defined cases: rows without an id, label or whole vector take no part (see
``usable_vectors``).  Of an anchor id that repeats, the smallest (label, vector)
counts; other repeated rows may each be picked.  Equal scores are ordered by id.  A
positive with a negative score has an empty window.  An anchor without positives or a
positive without negatives has no row; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.common import staged
from reelrank.llm.hyperplane_tree import build_tree
from reelrank.llm.vectors import usable_vectors

#: Beyond this size of a component, inner products may not fit 64 bits.
LARGEST = 2.0**26
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def _floor_share(score: Column, percent: int) -> Column:
    """floor(score * percent / 100) in whole numbers."""
    return F.floor(score.cast("decimal(20,0)") * percent / 100).cast("long")


def hard_negatives(df: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low_percent: int = 50,
                   high_percent: int = 95, id_col: str = "vec_id", vec_col: str = "vec", label_col: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for whole-number vectors.

    ``anchors`` is a condition on ``id``.  A negative's score lies between the two
    percentages of its positive's score, ends included.
    """
    usable = usable_vectors(df.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()), id_col, vec_col,
                            F.col(label_col).alias("label"), most=LARGEST)
    index = build_tree(usable)
    asking = (index.rows.where(anchors).groupBy("id").agg(F.min(F.struct("label", "vec")).alias("row"))
              .select("id", "row.label", "row.vec"))
    anywhere = asking.select("*", F.array(F.lit(LONG_MIN)).alias("lows"), F.array(F.lit(LONG_MAX)).alias("highs"))
    best = staged(index.search(anywhere, positives, same_label=True), "positives")

    score = F.col("score")
    windows = (best.groupBy(F.col("query_id").alias("id"))
               .agg(F.array_sort(F.collect_list(F.struct("rank", (-_floor_share(-score, low_percent)).alias("low"),
                                                         _floor_share(score, high_percent).alias("high")))).alias("w"))
               .select("id", F.col("w.low").alias("lows"), F.col("w.high").alias("highs")))
    found = index.search(asking.join(windows, "id"), negatives, same_label=False)
    chosen = best.select("query_id", (F.col("rank") - 1).alias("slot"), F.col("id").alias("positive_id"),
                         F.col("score").alias("positive_score"))
    return (found.join(chosen, ["query_id", "slot"])
            .select(F.col("query_id").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
