"""Top-k ranking and nested (item, score) lists shared by several outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, partition_by, order_by: list[Column], k: int | None, rank_col: str = "rank") -> DataFrame:
    """Keep ranks 1..k per partition under a total order, numbering them.

    Filtering directly on ``row_number`` lets Spark insert a partial
    per-partition limit (``WindowGroupLimit``) before the shuffle, so a hot key
    sends at most k rows per task instead of all its rows.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(rank_col) <= k) if k is not None else ranked


def nest_recs(ranked: DataFrame, key: str, item: str = "rid", score: str = "r",
              out_key: str | None = None) -> DataFrame:
    """Collect (item, score) pairs per key into ARRAY<STRUCT<rid, r>>.

    The list is ordered by score descending, then item ascending.  Callers
    bound the list (a top-k or a per-item neighbour set) before nesting.
    """
    pair = F.struct((-F.col(score)).alias("neg"), F.col(item).alias("rid"), F.col(score).alias("r"))
    out_key = out_key or key
    return (ranked.groupBy(key)
            .agg(F.array_sort(F.collect_list(pair)).alias("_l"))
            .select(F.col(key).alias(out_key),
                    F.transform("_l", lambda e: F.struct(e["rid"].alias("rid"), e["r"].alias("r"))).alias("recs")))
