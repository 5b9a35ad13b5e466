"""Whitening of embeddings: directions in which a set of vectors has unit variance.

The covariance matrix is never formed, as squaring would lose half of the digits. Every task
reduces its centred vectors, block by block, to one triangular factor; factors of many tasks are
combined in the same way, and the last one, whose size depends on the vectors' length alone,
is solved by :mod:`listwash.llm.bidiagonal`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listwash.llm.bidiagonal import EPS, right_singular
from listwash.session import stored

@dataclass
class Whitening:
    """``n`` vectors with their sums per dimension, and directions by falling variance (as columns)."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray

    def explained(self) -> np.ndarray:
        """Share of each direction in the whole variance (0 where nothing varies)."""
        return self.variances / (self.variances.sum() or 1.0)

    def centre(self, x: np.ndarray) -> np.ndarray:
        """Vectors less the mean; whole numbers are subtracted exactly before they are divided."""
        return (x * self.n - self.sums) / self.n if x.dtype.kind == "i" else x - self.sums / self.n

    def transform(self, x: np.ndarray, components: int) -> np.ndarray:
        """Whitened vectors; NaN along directions in which the fitted vectors don't vary."""
        variances = self.variances[:components]
        known = variances > (len(self.sums) * EPS) ** 2 * self.variances.max(initial=0)
        scales = np.where(known, np.sqrt(np.where(known, variances, 1)), np.nan)
        return self.centre(x) @ self.directions[:, :components] / scales


def _matrices(batches: Iterator[pa.RecordBatch], place: int = 0) -> Iterator[np.ndarray]:
    """One matrix per batch from a column of lists of equal length."""
    for batch in batches:
        if batch.num_rows:
            yield batch.column(place).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``part`` over all batches, as flat numbers; each task sends one row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for x in _matrices(batches):
            total = part(x) if total is None else total + part(x)
        if total is not None:
            yield pa.RecordBatch.from_pydict({"total": [total.ravel()]})

    parts = vectors.mapInArrow(run, f"total array<{kind}>").select(F.posexplode("total"))
    return np.array([r.total for r in parts.groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()])


def _factor(blocks: DataFrame, prepare: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """One triangular factor per task for all of its rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = None
        for x in _matrices(batches):
            x = prepare(x)
            factor = np.linalg.qr(x if factor is None else np.vstack([factor, x]), mode="r")
        if factor is not None:
            yield pa.RecordBatch.from_pydict({"row": list(factor)}, schema=pa.schema([("row", pa.list_(pa.float64()))]))

    return blocks.mapInArrow(run, "row array<double>")


def distinct_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """Each different vector of the most frequent length once, stored, in ``column``.

    Vectors that are NULL, empty, or hold NULL or non-finite entries are left out. Of lengths that
    are equally frequent the larger one counts.
    """
    entry = vectors.schema[column].dataType.elementType.typeName()
    kind = "double" if entry in ("float", "double") or entry.startswith("decimal") else "long"
    finite = F.forall(column, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    found = stored(vectors.select(F.col(column).cast(f"array<{kind}>").alias(column)).where(finite & (F.size(column) > 0)).distinct(), "vectors")
    common = found.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return found.where(F.size(column) == (common["size"] if common else 0))


def fit(distinct: DataFrame) -> Whitening:
    """Whitening of the rows of a table with one column of vectors of equal length.

    Vectors that should count once must be in the table once (see :func:`distinct_vectors`).
    """
    kind = distinct.schema[0].dataType.elementType.typeName()
    n = distinct.count()
    if not n:
        return Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)))
    whitening = Whitening(n, _summed(distinct, lambda x: x.sum(0), kind), np.zeros(0), np.zeros((0, 0)))
    factors = _factor(distinct, whitening.centre)
    for _ in range(2):  # tasks of even size, as few as the factors need
        factors = _factor(factors.hint("rebalance"), lambda x: x)
    factors = _factor(factors.repartition(1), lambda x: x)
    rows = np.array([r.row for r in factors.collect()])
    square = np.vstack([rows, np.zeros((len(whitening.sums) - len(rows), len(whitening.sums)))])
    values, directions = right_singular(square)
    return Whitening(n, whitening.sums, values / n, directions)


def identity_error(distinct: DataFrame, whitening: Whitening, components: int) -> float:
    """Largest difference of the whitened vectors' covariance from the identity matrix.

    Directions in which nothing varies don't count.
    """

    def moments(x: np.ndarray) -> np.ndarray:
        y = np.nan_to_num(whitening.transform(x, components))
        return y.T @ y

    if not whitening.n:
        return 0.0
    size = min(components, len(whitening.sums))
    covariance = _summed(distinct, moments, "double").reshape(size, size) / whitening.n
    known = covariance.diagonal() > 0
    return float(np.abs(covariance - np.eye(size))[np.ix_(known, known)].max(initial=0))


def whiten(vectors: DataFrame, column: str, whitening: Whitening, components: int) -> DataFrame:
    """All rows and columns of ``vectors`` whose ``column`` is a usable vector, with ``whitened``.

    ``whitened`` is an array of up to ``components`` numbers, NULL along directions in which the
    fitted vectors don't vary. Rows that :func:`distinct_vectors` would leave out are left out
    here too; repeated rows stay. An earlier column ``whitened`` is replaced.
    """
    entry = vectors.schema[column].dataType.elementType.typeName()
    kind = "double" if entry in ("float", "double") or entry.startswith("decimal") else "long"
    finite = F.forall(column, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    kept = vectors.drop("whitened").where((F.size(column) == len(whitening.sums)) & (F.size(column) > 0) & finite)
    place = kept.columns.index(column)
    schema = kept.withColumn("whitened", F.lit(None).cast("array<double>")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in _matrices([batch], place):
                y = whitening.transform(x.astype(np.int64 if kind == "long" else float), components)
                flat = pa.array(y.ravel(), from_pandas=True)  # NaN becomes NULL
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(y) + 1, dtype=np.int32) * y.shape[1]), flat)
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "whitened"])

    return kept.mapInArrow(run, schema)
