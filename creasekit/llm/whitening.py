"""Whitening of embeddings by shifted CholeskyQR.

The covariance of nearly dependent columns loses half of all digits, so the
vectors are made orthogonal instead.  Each pass adds up the Gram matrix of the
centred rows over the whole cluster, takes its Cholesky factor (with a small
shift, so that it exists for dependent columns too), and the next pass solves
the rows by that factor.  After two or three passes the rows are orthogonal to
double precision; the product of the factors then has the singular values and
directions of all rows, though it is only as large as one vector squared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import read_table, stored

MERGING_TASKS = 8
MOST_PASSES = 8
_EPS = float(np.finfo(float).eps)


def on_grid(vector: str, steps: int = 64, offset: int = 1_000_000) -> Column:
    """Entries as whole numbers of 1/steps, moved by offset; null if the vector or an entry is null or not finite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + F.lit(offset)))


def added_up(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Sum of part(x) over blocks x (rows, width) of the column `x`.

    Every task adds up its own rows; a few tasks merge these sums before the
    driver adds the rest, so it never receives a matrix from each task.
    """
    def of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, width))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"part": pa.array([total.tobytes()], pa.binary())})

    kind = part(np.zeros((0, width), dtype=np.int64))

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            for data in batch["part"]:
                found = np.frombuffer(data, kind.dtype)
                total = found if total is None else total + found
        if total is not None:
            yield pd.DataFrame({"part": [total.tobytes()]})

    parts = (rows.select("x").mapInArrow(of_rows, "part binary").repartition(MERGING_TASKS)
             .mapInPandas(merged, "part binary").toPandas()["part"])
    return sum((np.frombuffer(p, kind.dtype) for p in parts), np.zeros(kind.size, kind.dtype)).reshape(kind.shape)


@dataclass
class Whitening:
    """n vectors with the sums per dimension; directions (dimensions, components) map centred vectors to unit variance."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x minus the mean; the whole part of the mean is taken off first, without any rounding."""
        return (x - self.sums // self.n) - (self.sums % self.n) / self.n

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Sum of (n * x - sums) squared, exact; None where it is too large for 64 bits."""
        steps = x - self.sums // self.n
        if float(np.abs(steps).max(initial=0) + 1) * self.n < 2.0 ** 31 / np.sqrt(max(x.shape[1], 1)):
            return ((self.n * steps - self.sums % self.n) ** 2).sum(axis=1).tolist()
        exact = [sum(v * v for v in row) for row in (self.n * steps.astype(object) - self.sums % self.n).tolist()]
        return [v if v < 2 ** 63 else None for v in exact]


def cholesky(gram: np.ndarray) -> np.ndarray:
    """Upper factor of gram plus the smallest shift, in steps of a hundred, that lets it exist."""
    shift = len(gram) * _EPS * np.trace(gram)
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift *= 100


def fit(vectors: DataFrame, width: int, components: int) -> Whitening | None:
    """Whitening of the rows `x` (arrays of width whole numbers); None without rows.

    Directions in which the vectors do not vary at all have no unit variance and are left out.
    """
    counted = added_up(vectors, lambda x: np.append(x.sum(axis=0), len(x)), width)
    sums, n = counted[:-1], int(counted[-1])
    if not n:
        return None
    found = Whitening(n, sums, np.zeros((width, 0)), np.zeros(0), 0.0)
    factors: list[np.ndarray] = []

    def gram(x: np.ndarray) -> np.ndarray:
        rows = found.centred(x).T
        for factor in factors:
            rows = np.linalg.solve(factor.T, rows)
        return rows @ rows.T

    whole = np.eye(width)
    for _ in range(MOST_PASSES):
        products = added_up(vectors, gram, width)
        if not products.any():  # all vectors are equal
            return found
        # Orthogonal rows give a one for each direction, and a zero for those without variance.
        if factors and np.abs(products @ products - products).max() < 1e-11:
            break
        factors.append(cholesky(products))
        whole = factors[-1] @ whole
    _, lengths, directions = np.linalg.svd(whole)
    kept = np.flatnonzero(lengths > lengths[0] * width * 10 * _EPS)[:components]
    found.directions = directions[kept].T / (lengths[kept] / np.sqrt(n))
    found.explained = lengths[kept] ** 2 / (lengths ** 2).sum()

    def moments(x: np.ndarray) -> np.ndarray:
        rows = found.centred(x) @ found.directions
        return np.vstack([rows.T @ rows, rows.sum(axis=0)])

    sampled = added_up(vectors, moments, width) / n
    covariance = sampled[:-1] - np.outer(sampled[-1], sampled[-1])
    found.identity_error = float(np.abs(covariance - np.eye(len(kept))).max())
    return found


def whitened(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Whiten vectors (vec_id, x: array of whole numbers) on the components of most variance.

    The fit counts every distinct vector once, so copies do not weigh more.
    Returns a row per input row and component, numbered from 1 by falling
    variance: vec_id, component, n (distinct vectors), deviation (squared
    distance from the mean, times n squared; null beyond 64 bits), whitened,
    explained (the component's share of all variance) and identity_error (how far
    the whitened vectors' covariance is from the identity).  Rows with a null
    vector, or with another length than most have, are left out.  Components
    without variance do not exist, so equal vectors, or one alone, give no rows.
    """
    known = vectors.where("x is not null and size(x) > 0")
    sizes = known.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = sizes["width"] if sizes else 1
    known = known.where(F.size("x") == width)
    model = fit(stored(known.select("x").distinct(), "distinct-vectors"), width, components)
    if model is None:
        model = Whitening(1, np.zeros(width, np.int64), np.zeros((width, 0)), np.zeros(0), 0.0)

    @F.pandas_udf("deviation bigint, whitened array<double>")
    def project(column: pd.Series) -> pd.DataFrame:
        x = np.array(column.tolist(), dtype=np.int64).reshape(-1, width)
        return pd.DataFrame({"deviation": pd.array(model.deviation(x), dtype="Int64"),
                             "whitened": list(model.centred(x) @ model.directions)})

    shares = F.lit(model.explained.tolist()).cast("array<double>")
    return (known.select("vec_id", project("x").alias("found"))
            .select("vec_id", "found.deviation", F.posexplode("found.whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"),
                    "deviation", "whitened", F.get(shares, F.col("at")).alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))


def whitened_embeddings(spark, data_dir: str) -> DataFrame:
    """Whitened components of every embedding, on a grid of 64ths."""
    table = read_table(spark, data_dir, "embeddings")
    return whitened(table.select("vec_id", on_grid("embedding").alias("x")))
