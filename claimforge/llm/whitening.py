"""Whitening of embeddings: uncorrelated components of unit variance, the widest first.

The covariance is summed over all vectors by Spark.  Its components come from
spectral divide and conquer: the polar factor of the shifted covariance, found by
the QDWH iteration, is the matrix sign, and with it the projector on all
components above the shift.  The space is split there, and both parts are split
again until every part is a single direction.  The components, at most as many
numbers as the covariance has, then go to every task that whitens vectors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPONENTS = 32
EPS = float(np.finfo(float).eps)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a square matrix, by dynamically weighted Halley steps on QR."""
    n = len(a)
    x, low, eye = a / np.linalg.norm(a), EPS, np.eye(n)
    for _ in range(20):
        # The weights that lift a smallest singular value of ``low`` furthest.
        d = np.cbrt(4 * (1 - low ** 2) / low ** 4)
        p = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low ** 2) / (low ** 2 * np.sqrt(1 + d))) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        ortho, _ = np.linalg.qr(np.vstack([np.sqrt(r) * x, eye]))
        new = q / r * x + (p - q / r) / np.sqrt(r) * ortho[:n] @ ortho[n:].T
        moved, x = np.linalg.norm(new - x), new
        low = min(1.0, low * (p + q * low ** 2) / (1 + r * low ** 2))
        if low > 1 - 10 * EPS and moved < np.cbrt(5 * EPS):
            break
    return x


def _split(a: np.ndarray) -> tuple[np.ndarray, int] | None:
    """A basis whose first k vectors span the components above a shift and the others the rest."""
    n, middle = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - middle * np.eye(n)) / np.sqrt(n)
    if spread <= 4 * EPS * np.linalg.norm(a):
        return None
    start = np.random.default_rng(n).standard_normal((n, n))
    # A shift on an eigenvalue doesn't split cleanly, so others follow the median.
    for shift in (np.median(np.diag(a)), middle, *(middle + t * spread for t in (0.31, -0.31, 0.07, -0.07, 0.73, -0.73))):
        above = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
        k = int(round(np.trace(above)))
        if not 0 < k < n:
            continue
        basis = start
        for _ in range(2):
            basis, _ = np.linalg.qr(np.hstack([above @ basis[:, :k], basis[:, k:] - above @ basis[:, k:]]))
        if np.abs(basis[:, k:].T @ a @ basis[:, :k]).max() <= 100 * n * EPS * np.linalg.norm(a):
            return basis, k
    return None


def eigen(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and their unit vectors as columns."""
    values, vectors, parts = [], [], [(a, np.eye(len(a)))]
    while parts:
        part, basis = parts.pop()
        halves = _split(part) if len(part) > 1 else None
        if halves is None:
            values.append(np.diag(part))
            vectors.append(basis)
            continue
        turn, k = halves
        for own in (turn[:, :k], turn[:, k:]):
            inner = own.T @ part @ own
            parts.append(((inner + inner.T) / 2, basis @ own))
    values, vectors = np.concatenate(values), np.hstack(vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))), F.lit(False))


def _summed(vectors: DataFrame, rows: Callable[[np.ndarray], np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and covariance of ``rows(vectors)``, whose rows are already centred but for rounding.

    Each task adds up its own products, a few tasks add up theirs, and one the last few matrices.
    """
    few = math.isqrt(vectors.rdd.getNumPartitions())

    def products(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size + 1, size + 1))
        for frame in frames:
            if len(frame):
                one = np.hstack([np.ones((len(frame), 1)), rows(np.stack(frame.vector))])
                total += one.T @ one
        yield pd.DataFrame({"row": range(size + 1), "products": list(total)})

    def added(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size + 1, size + 1))
        for frame in frames:
            if len(frame):
                np.add.at(total, frame["row"].to_numpy(), np.stack(frame.products))
        yield pd.DataFrame({"row": range(size + 1), "products": list(total)})

    schema = "row int, products array<double>"
    partial = vectors.select("vector").mapInPandas(products, schema)
    final = partial.repartition(max(1, few)).mapInPandas(added, schema).repartition(1).mapInPandas(added, schema)
    total = np.array([r.products for r in final.orderBy("row").collect()])
    mean = total[0, 1:] / total[0, 0]
    return mean, total[1:, 1:] / total[0, 0] - np.outer(mean, mean)


@dataclass(frozen=True)
class Whitening:
    """Components fitted to ``n`` vectors: variances fall, vectors are the columns of ``components``."""

    n: int
    sums: list
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    @property
    def explained(self) -> list[float]:
        """Each component's share of the total variance."""
        return (self.variances / self.total_variance).tolist()

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - np.array(self.sums, float) / self.n) @ (self.components / np.sqrt(self.variances))

    def apply(self, vectors: DataFrame) -> DataFrame:
        """Add ``whitened``, one number for each component, to :func:`usable_vectors`."""

        def each(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                if len(frame):
                    yield frame.assign(whitened=list(self.whitened(np.stack(frame.vector))))

        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema.fields)
        return self._of_size(vectors).mapInPandas(each, f"{fields}, whitened array<double>")

    def identity_error(self, vectors: DataFrame) -> float:
        """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
        size = len(self.variances)
        _, covariance = _summed(self._of_size(vectors), self.whitened, size)
        return float(np.abs(covariance - np.eye(size)).max(initial=0))

    def _of_size(self, vectors: DataFrame) -> DataFrame:
        return vectors.where(F.size("vector") == len(self.sums))


def usable_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id`` and ``vector`` of the rows whose vector is there and holds finite numbers only."""
    return table.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(usable(F.col("vector")))


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """The widest components of all ``vectors``, as :func:`usable_vectors` gives them.

    Sums of whole numbers are exact.  Repeated vectors count each time.  Vectors of another length than most
    have (the longer at a tie) are left out, as are components without variance: one vector or none has no
    component at all.
    """
    # One pass for the sums by length and place; a single row of one number for each dimension comes back.
    places = vectors.select(F.size("vector").alias("size"), F.posexplode("vector").alias("place", "value"))
    sums = places.groupBy("size", "place").agg(F.count("*").alias("n"), F.sum("value").alias("sum"))
    most = (sums.groupBy("size").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("place", "sum"))).alias("sums"))
            .orderBy(F.desc("n"), F.desc("size")).first())
    if most is None:
        return Whitening(0, [], np.zeros(0), np.zeros((0, 0)), 0.0)
    totals = [s["sum"] for s in most["sums"]]
    mean = np.array(totals, float) / most["n"]
    _, covariance = _summed(vectors.where(F.size("vector") == len(totals)), lambda x: x - mean, len(totals))
    values, axes = eigen(covariance)
    kept = int((values[:components] > len(values) * EPS * max(values[0], 0)).sum())
    return Whitening(most["n"], totals, values[:kept], axes[:, :kept], float(np.trace(covariance)))
