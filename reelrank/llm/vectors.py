"""Vectors in tables: which rows are usable, and how tasks turn them into matrices."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame, id_col: str, vec_col: str, *more: Column, most: float = math.inf) -> DataFrame:
    """(id, vec as array<double>, more...) of the rows with a whole vector.

    A vector is whole if every component is there, finite and, in size, below
    ``most``.  If lengths differ, the most frequent one counts (of several, the
    longest) and rows of other lengths are left out.
    """
    rows = df.select(F.col(id_col).alias("id"), F.col(vec_col).cast("array<double>").alias("vec"), *more)
    rows = rows.where(F.size("vec") > 0).where(F.forall("vec", lambda x: x.isNotNull() & (F.abs(x) < most)))
    lengths = rows.groupBy(F.size("vec").alias("length")).count().sort(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("vec") == (lengths["length"] if lengths else 0))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of an Arrow list column as the rows of a matrix."""
    if len(column) == 0:
        return np.zeros((0, 0))
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(len(column), -1) \
        if isinstance(column, pa.Array) else pc.list_flatten(column).to_numpy().reshape(len(column), -1)


def vector_sample(vectors: DataFrame, rows: int) -> np.ndarray:
    """At most ``rows`` different vectors, picked by the hash of their ids, for fitting an index."""
    picked = vectors.sort(F.xxhash64("id"), "id").select("vec").limit(rows).collect()
    return np.unique(np.array([r["vec"] for r in picked], dtype=float), axis=0) if picked else np.zeros((0, 0))


def far_apart(sample: np.ndarray, count: int) -> np.ndarray:
    """At most ``count`` rows of ``sample``, each in turn the farthest from those already chosen."""
    chosen, apart = [], np.full(len(sample), np.inf)
    while len(chosen) < count and apart.max(initial=0) > 0:
        chosen.append(int(apart.argmax()))
        apart = np.minimum(apart, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
    return sample[chosen]


def summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], shape: Sequence[int],
           kind: str = "double") -> np.ndarray:
    """The sum over all rows of the array that ``part`` makes of each batch's matrix.

    Every task adds up its own rows and returns one array, so what meets in the
    shuffle and on the driver depends on the array's size alone.
    """
    def run(batches):
        total = 0
        for batch in batches:
            if len(batch):
                total = total + part(matrix(batch.column("vec")))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size), pa.int32()), pa.array(total.ravel())],
                                             ["entry", "value"])

    found = (vectors.select("vec").mapInArrow(run, f"entry int, value {kind}")
             .groupBy("entry").agg(F.sum("value").alias("value")).collect())
    result = np.zeros(math.prod(shape), dtype=np.int64 if kind == "long" else float)
    for entry, value in found:
        result[entry] = value
    return result.reshape(shape)
