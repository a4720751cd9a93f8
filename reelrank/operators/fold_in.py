"""New user vectors between trainings, with the movie vectors kept as they are.

With fixed movie vectors, a user's best vector is the solution of one small linear
system, built from the sums of ``v v'`` and ``score * v`` over the user's ratings.
Sums are taken where blocks of users meet blocks of movies, so a movie's vector travels
once to each block of users and not with every rating.  Repeated ratings of a movie are
one row by then, so no user has more rows than there are movies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.blocks import COLUMN_BLOCK, block_sums


def _rows_of(column: pa.Array) -> np.ndarray:
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(len(column), -1)


def fold_in_users(triples: DataFrame, movie_factors: DataFrame, reg: float = 0.01,
                  users: int | None = None, movie_block_size: int = COLUMN_BLOCK) -> DataFrame:
    """(id, features, n): each user's vector for its ratings (uid, mid, score).

    The vector u minimises the sum of ``(score - u.v)^2`` over the user's n rows, plus
    ``reg * n * |u|^2``.  Every row counts, repeats included; rows without a score or
    without a movie vector do not, and users without any other row have no vector.
    ``users`` is about how many users there are, where the caller knows it.
    """
    scored = triples.where(F.col("score").isNotNull())
    pairs = scored.groupBy("uid", "mid").agg(F.count(F.lit(1)).alias("times"), F.sum("score").alias("total"))
    vectors = movie_factors.select("id", F.col("features").cast("array<double>").alias("features"))
    if users is None:
        users = scored.agg(F.approx_count_distinct("uid")).first()[0]
    sums = block_sums(pairs, vectors, users, item_block_size=movie_block_size)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            n, sums = batch.column(1).to_numpy(), _rows_of(batch.column(2))
            rank = int((np.sqrt(9 + 8 * sums.shape[1]) - 3) / 2 + 0.5)  # a row has rank * (rank + 3) / 2 sums
            row, column = np.triu_indices(rank)
            left = np.zeros((len(n), rank, rank))
            left[:, row, column] = left[:, column, row] = sums[:, :-rank]
            left += reg * n[:, None, None] * np.eye(rank)
            vectors = np.linalg.solve(left, sums[:, -rank:, None])[:, :, 0]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(vectors), pa.list_(pa.float64())), batch.column(1)],
                                             ["id", "features", "n"])

    if movie_factors.count() > movie_block_size:
        added = F.reduce(F.collect_list("sums"), F.array().cast("array<double>"),
                         lambda total, part: F.zip_with(total, part, lambda a, b: F.coalesce(a, F.lit(0.0)) + b))
        sums = sums.groupBy("uid").agg(F.sum("n").alias("n"), added.alias("sums"))
    return sums.mapInArrow(solve, "id long, features array<double>, n long")
