"""Whiten vectors by a distributed QR factorisation, without forming their covariance.

Shifted CholeskyQR: the centred rows X are factored as X = QR.  A pass over all
rows adds up the Gram matrix of the current Q, whose Cholesky factor makes Q more
orthogonal by a triangular solve; a small shift keeps the first factor defined for
badly scaled data.  Three passes bring Q to working precision.  Only R, the product
of the factors, is kept: its singular vectors are the principal components, and its
singular values squared over n are their variances.  Rows are never rewritten
between passes; each task solves its own rows anew.

Defined cases: rows without a whole vector (see ``usable_vectors``) take no part and
have no result.  Repeated rows count each.  Components without variance (constant
columns, fewer rows than columns) have a null ``whitened`` and explain 0.  An empty
table gives an empty result.  Ids may be null; other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.common import staged
from reelrank.llm.vectors import matrix, summed, usable_vectors

PASSES = 3
EPS = np.finfo(float).eps
#: A component with a smaller share of the variance has none but rounding errors.
NO_VARIANCE = 1e-13
RESULT = ("id {id}, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


@dataclass
class Whitening:
    """Whitening of whole-number vectors: their count and sums, principal components and variances."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    identity_error: float | None = None

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        """Coordinates with unit variance; NaN for components without variance."""
        scale = np.where(self.live, self.variances, np.nan)
        return (rows - self.sums / self.n) @ self.components / np.sqrt(scale[:self.components.shape[1]])

    @property
    def live(self) -> np.ndarray:
        return self.variances > NO_VARIANCE * self.variances.sum()

    def deviations(self, rows: np.ndarray) -> list[int | None]:
        """Sum of (n * x - sum)^2 per row, in exact whole numbers; None beyond 64 bits."""
        far = np.abs(rows).max(initial=0) * self.n * 2
        apart = self.n * rows.astype(np.int64 if far < 2**62 else object) - self.sums.astype(np.int64 if far < 2**62 else object)
        exact = apart if apart.size and float(np.abs(apart).max()) ** 2 * rows.shape[1] < 2**62 else apart.astype(object)
        return [int(d) if d < 2**63 else None for d in (exact * exact).sum(axis=1)]


def fit_whitening(vectors: DataFrame, dims: int, n: int, keep: int) -> Whitening:
    """Fit on every row of ``vectors`` (id, vec of whole numbers)."""
    sums = summed(vectors, lambda x: x.astype(np.int64).sum(axis=0), (dims,), "long")
    mean, factors = sums / n, []

    def gram(x: np.ndarray) -> np.ndarray:
        q = (x - mean).T
        for r in factors:
            q = np.linalg.solve(r.T, q)
        return q @ q.T

    for step in range(PASSES):
        g = summed(vectors, gram, (dims, dims))
        # later passes start near the identity; their tiny shift only matters for columns without variance
        shift = 11 * (n * dims + dims * (dims + 1)) * EPS if step == 0 else dims * EPS
        factors.append(np.linalg.cholesky(g + np.eye(dims) * max(min(shift, 1e-3) * np.trace(g), 1e-300)).T)
    r = factors[0]
    for factor in factors[1:]:
        r = factor @ r
    _, values, rows = np.linalg.svd(r)
    found = Whitening(n, sums, rows[:keep].T, values**2 / n)
    live = found.live[:keep]
    if live.any():
        def spread(x: np.ndarray) -> np.ndarray:
            white = found(x)[:, live]
            return white.T @ white
        covariance = summed(vectors, spread, (live.sum(), live.sum())) / n
        found.identity_error = float(np.abs(covariance - np.eye(live.sum())).max())
    return found


def whiten(df: DataFrame, components: int = 8, id_col: str = "vec_id", vec_col: str = "vec") -> DataFrame:
    """A row per vector and principal component, numbered from 1 by falling variance.

    ``vec_col`` holds whole numbers below 2^53.  ``whitened`` is the coordinate
    with unit variance, ``explained`` the component's share of the variance,
    ``deviation`` n^2 times the row's squared distance from the mean, exact (null
    beyond 64 bits), and ``identity_error`` how far the covariance of all whitened
    rows is from the identity at most.
    """
    vectors = staged(usable_vectors(df, id_col, vec_col, most=2.0**53), "vectors")
    schema = RESULT.format(id=vectors.schema["id"].dataType.simpleString())
    shape = vectors.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vec")).alias("dims")).first()
    if not shape["n"]:
        return df.sparkSession.createDataFrame([], schema)
    model = fit_whitening(vectors, shape["dims"], shape["n"], min(components, shape["dims"]))
    count = model.components.shape[1]
    explained = np.where(model.live, model.variances, 0) / max(model.variances.sum(), 1e-300)

    def run(batches):
        for batch in batches:
            x, size = matrix(batch.column("vec")), len(batch)
            if size:
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").take(pa.array(np.repeat(np.arange(size), count))),
                    pa.array(np.tile(np.arange(1, count + 1), size), pa.int32()),
                    pa.array(np.full(size * count, model.n), pa.int64()),
                    pa.array([d for d in model.deviations(x) for _ in range(count)], pa.int64()),
                    pa.array(model(x).ravel(), pa.float64(), from_pandas=True),
                    pa.array(np.tile(explained[:count], size), pa.float64()),
                    pa.array([model.identity_error] * (size * count), pa.float64())], [f.split()[0] for f in schema.split(", ")])

    return vectors.mapInArrow(run, schema)
