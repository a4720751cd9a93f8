"""Approximate nearest neighbours from the order in which vectors see common pivots.

Near vectors have nearly the same nearest pivots in nearly the same order.  The
index keeps, for every row, the order of its nearest pivots, in shards of bounded
size.  A shard's search posts its rows under their pivots (an inverted file per
pivot), so a query only meets rows that share some of its nearest pivots.  Rows are
ranked by the footrule distance of the two orders: the sum, over all pivots, of how
far apart a pivot's places are, where a pivot outside an order has the place after
its last.  The best share of each shard is ranked again by Euclidean distance.

Pivots come from a bounded sample of the rows; all rows are indexed.  Queries and
rows meet in groups of bounded size, one for each shard and block of queries, and
only ``k`` rows a query leave a group.

Defined cases: rows without an id or a whole vector (see ``usable_vectors``) take no
part, nor do zero vectors.  A query never finds rows with its own id.  Rows that
repeat are found as often as they occur; of a query id that repeats, the smallest
vector is searched.  Equal distances are ordered by id.  Where fewer than ``k`` other
rows exist, all are returned; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.common import staged
from reelrank.llm.vectors import far_apart, matrix, usable_vectors, vector_sample
from reelrank.operators.ranking import top_k

#: Pivots, chosen far apart from so many sampled rows; close ones would see a dense group of rows alike.
PIVOTS, SAMPLE_ROWS = 192, 4096
#: Nearest pivots that a row is posted under.
ORDER = 64
SHARD_ROWS = 16384
QUERY_BLOCK = 4096
#: Rows of a shard that are ranked by distance: this share, and this many at least.
SHARE, LEAST = 0.1, 1000


@dataclass
class PermutationIndex:
    """``rows`` has (id, vec, near, shard), ``near`` being the numbers of the nearest pivots, nearest first."""

    rows: DataFrame
    pivots: np.ndarray
    shards: int

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """(query_id, rank, id, distance) of the ``k`` nearest rows found for each query (id, vec)."""
        queries = queries.groupBy("id").agg(F.min("vec").alias("vec"))
        blocks = -(-queries.count() // QUERY_BLOCK)
        if not blocks or not self.shards:
            return queries.sparkSession.createDataFrame([], "query_id long, rank int, id long, distance double")
        asked = (with_pivot_order(queries, self.pivots)
                 .withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int"))
                 .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(self.shards - 1)))))
        held = self.rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        pivots = len(self.pivots)
        found = (asked.groupBy("shard", "block").cogroup(held.groupBy("shard", "block"))
                 .applyInArrow(lambda q, r: _search_shard(q, r, k, pivots), "query_id long, id long, distance double"))
        return (top_k(found, ["query_id"], [F.asc("distance"), F.asc("id")], k)
                .select("query_id", "rank", "id", "distance"))


def with_pivot_order(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add ``near``: the numbers of the nearest pivots, nearest first."""
    def run(batches):
        for batch in batches:
            x = matrix(batch.column("vec"))
            if len(x):
                apart = (pivots**2).sum(axis=1) - 2 * x @ pivots.T
                near = np.argsort(apart, axis=1, kind="stable")[:, :ORDER].astype(np.int16)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(list(near), pa.list_(pa.int16()))], [*batch.schema.names, "near"])

    return vectors.select("id", "vec").mapInArrow(run, "id long, vec array<double>, near array<short>")


def build_index(df: DataFrame, id_col: str = "vec_id", vec_col: str = "vec") -> PermutationIndex:
    """Index every usable row of ``df``."""
    vectors = usable_vectors(df.where(F.col(id_col).isNotNull()), id_col, vec_col)
    vectors = vectors.where(F.exists("vec", lambda x: x != 0)).withColumn("id", F.col("id").cast("long"))
    pivots, count = far_apart(vector_sample(vectors, SAMPLE_ROWS), PIVOTS), vectors.count()
    shards = -(-count // SHARD_ROWS)
    rows = with_pivot_order(vectors, pivots).withColumn("shard", F.pmod(F.xxhash64("id", "vec"), F.lit(max(shards, 1))).cast("int"))
    return PermutationIndex(staged(rows, "permutation-index"), pivots, shards)


def nearest_rows(df: DataFrame, queries: Column, k: int = 10, id_col: str = "vec_id", vec_col: str = "vec") -> DataFrame:
    """For each row that meets the condition ``queries`` on ``id``, its ``k`` nearest others among all rows."""
    index = build_index(df, id_col, vec_col)
    return index.search(index.rows.where(queries).select("id", "vec"), k)


def _search_shard(queries: pa.Table, rows: pa.Table, k: int, pivots: int) -> pa.Table:
    rows = rows.sort_by("id")
    ids, x, near = rows["id"].to_numpy(), matrix(rows["vec"]), matrix(rows["near"])
    query_ids, q, order = queries["id"].to_numpy(), matrix(queries["vec"]), matrix(queries["near"])
    length = near.shape[1]
    # posted[starts[p]:starts[p + 1]] are the rows posted under pivot p, and places where they have it
    by_pivot = np.argsort(near.ravel(), kind="stable")
    posted, places = by_pivot // max(length, 1), by_pivot % max(length, 1)
    starts = np.searchsorted(near.ravel()[by_pivot], np.arange(pivots + 1))
    out = []
    for query_id, vec, its_order in zip(query_ids, q, order if len(ids) else []):
        # footrule distance = constant - 2 * common, as every order has the same length
        common = np.zeros(len(ids), dtype=np.int32)
        for place, pivot in enumerate(its_order):
            under = slice(starts[pivot], starts[pivot + 1])
            common[posted[under]] += length - np.maximum(places[under], place)
        common[ids == query_id] = -1
        ranked = np.argsort(-common, kind="stable")[:max(LEAST, int(SHARE * len(ids)))]
        best = np.sort(ranked[common[ranked] >= 0])
        apart = np.sqrt(((x[best] - vec) ** 2).sum(axis=1))
        first = np.argsort(apart, kind="stable")[:k]
        out.append((np.full(len(first), query_id), ids[best[first]], apart[first]))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, int), np.zeros(0, int), np.zeros(0)]
    return pa.table(dict(zip(("query_id", "id", "distance"), columns)))
