"""Whitening of embedding vectors: uncorrelated components of variance one.

Components may be stored as whole numbers, so vectors are put on a grid first, and
sums over them are exact. The directions are the eigenvectors of the covariance,
which is never formed, as squaring would cost half of the digits:

* Tasks reduce their centred rows to a triangular factor by QR, block by block,
  and the factors are joined in a tree. The last one is as small as a vector squared.
* Householder reflections make it bidiagonal, and the differential quotient-difference
  algorithm with shifts (dqds) finds the singular values, small ones as exactly as large ones.
* A twisted factorisation gives the direction for each singular value.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm.ranges import join_parts
from silverline.llm.storage import stored
from silverline.sources.tables import read_table

COMPONENTS = 4
#: Steps of the grid between 0 and 1.
STEPS = 256
TINY = np.finfo(float).eps
LONG = np.iinfo(np.int64)

OUTPUT = "vec_id long, component int, n long, deviation long, whitened double, explained double"


class Whitening(NamedTuple):
    """What the distinct vectors of one length give: their number and sums, the directions
    (one a column), their variances, and the variance of all components together."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    trace: float

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """The whitened components of rows on the grid; NaN where the vectors don't vary."""
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(self.variances > 0, (rows - self.sums.astype(float) / self.n) @ self.directions / np.sqrt(self.variances), np.nan)

    def deviation(self, rows: np.ndarray) -> list[int | None]:
        """For each row the sum over its components of (n * x - sum) ** 2, exactly; None if a long can't hold it."""
        largest = self.n * float(np.abs(rows).max(initial=0)) + float(np.abs(self.sums).max(initial=0))
        kind = np.int64 if largest**2 * rows.shape[1] < LONG.max else object
        found = ((rows.astype(kind) * self.n - self.sums.astype(kind)) ** 2).sum(axis=1).tolist()
        return [x if x <= LONG.max else None for x in found]


def to_grid(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``size`` and ``x``, the floor of STEPS times each component as packed
    64-bit integers, of the rows whose vector has finite components throughout."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, packed = [], [], []
            for vec_id, vector in zip(batch.column("vec_id").to_pylist(), batch.column("embedding").to_pylist(), strict=True):
                values = np.array([] if vector is None else vector, float)
                if len(values) and np.isfinite(values).all():
                    ids.append(vec_id)
                    sizes.append(len(values))
                    with np.errstate(over="ignore"):
                        grid = np.floor(STEPS * values)
                    whole = np.clip(grid, -(2.0**62), 2.0**62).astype("<i8")
                    packed.append(whole.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(packed, pa.binary())], ["vec_id", "size", "x"])

    return vectors.select(vectors["vec_id"].cast("long"), "embedding").mapInArrow(run, "vec_id long, size long, x binary")


def _by_size(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[int, np.ndarray, pd.DataFrame]]:
    for frame in frames:
        for size, rows in frame.groupby("size"):
            yield int(size), np.frombuffer(b"".join(rows["x"]), "<i8").reshape(len(rows), -1), rows


def _sum_up(fit: DataFrame, measure: Callable[[int, np.ndarray], np.ndarray], kind: str) -> dict[int, np.ndarray]:
    """``measure`` of all rows of each size, added up: one row per number and task goes to Spark's sum."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for size, rows, _ in _by_size(frames):
            total[size] = total.get(size, 0) + measure(size, rows)
        for size, values in total.items():
            yield pd.DataFrame({"size": size, "place": range(len(values)), "value": [Decimal(v) if kind != "double" else v for v in values.tolist()]})

    found = fit.mapInPandas(run, f"size long, place long, value {kind}").groupBy("size", "place").agg(F.sum("value").cast(kind).alias("value"))
    out: dict[int, list] = {}
    for row in found.orderBy("size", "place").collect():
        out.setdefault(row["size"], []).append(row["value"])
    return {size: np.array(values if kind == "double" else list(map(int, values)), float if kind == "double" else object) for size, values in out.items()}


def _triangular(rows: np.ndarray) -> np.ndarray:
    return np.linalg.qr(rows, mode="r")


def triangular_factors(fit: DataFrame, sums: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """For each size the R of the QR factorisation of all centred rows."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, np.ndarray] = {}
        for size, rows, _ in _by_size(frames):
            centred = rows - sums[size][1:].astype(float) / int(sums[size][0])
            held[size] = _triangular(np.vstack([held.get(size, np.zeros((0, size))), centred]))
        for size, r in held.items():
            yield pd.DataFrame({"size": [size], "part": TaskContext.get().partitionId(), "r": [r.tobytes()]})

    def join(one: tuple, other: tuple) -> tuple:
        size, r = one
        return size, _triangular(np.vstack([np.frombuffer(x).reshape(-1, int(size)) for x in (r, other[1])])).tobytes()

    parts = fit.mapInPandas(run, "size long, part long, r binary").select("size", "part", F.col("size").alias("columns"), "r")
    return {row["size"]: np.frombuffer(row["r"]).reshape(-1, row["size"]) for row in join_parts(parts, join, "whitening-factors").collect()}


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The diagonal and the one above it of ``Q.T @ r @ V``, which is zero elsewhere, and V."""
    size = r.shape[1]
    a = np.vstack([r, np.zeros((size - len(r), size))]) if len(r) < size else r.copy()
    v = np.eye(size)

    def reflector(x: np.ndarray) -> np.ndarray:
        """The unit vector whose reflection leaves only the first component of ``x``."""
        u = x.copy()
        u[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(u)
        return u / length if length else u

    for k in range(size):
        u = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(u, u @ a[k:, k:])
        if k < size - 1:
            u = reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ u, u)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ u, u)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Of a bidiagonal matrix, in falling order, by dqds."""
    blocks, found = [((diagonal**2).tolist(), (above**2).tolist(), 0.0)], []
    while blocks:
        q, e, shifted = blocks.pop()
        while len(q) > 1:
            apart = next((k for k in reversed(range(len(e))) if e[k] <= TINY**2 * (shifted + q[k])), None)
            if apart is not None:
                blocks.append((q[: apart + 1], e[:apart], shifted))
                q, e = q[apart + 1 :], e[apart + 1 :]
                continue
            # The smaller eigenvalue of the last two rows is near the smallest of all.
            middle = (q[-2] + q[-1] + e[-1]) / 2
            shift = max(0.0, middle - max(0.0, middle**2 - q[-2] * q[-1]) ** 0.5)
            for less in (shift, shift / 4, shift / 16, 0.0):
                step = _dqds(q, e, less)
                if step:
                    q, e, shifted = *step, shifted + less
                    break
        found.append(shifted + q[0])
    return np.sort(found)[::-1]


def _dqds(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One step: the squares of a bidiagonal matrix whose squared singular values are less by ``shift``; None if that is too much."""
    new_q, new_e, d = [], [], q[0] - shift
    for k, above in enumerate(e):
        if d < 0:
            return None
        new_q.append(d + above)
        ratio = q[k + 1] / new_q[-1]
        new_e.append(above * ratio)
        d = d * ratio - shift
    return None if d < 0 else ([*new_q, d], new_e)


def direction(diagonal: np.ndarray, above: np.ndarray, value: float, others: np.ndarray) -> np.ndarray:
    """The right singular vector of a bidiagonal matrix for a squared singular value.

    ``B.T @ B - value`` is factorised from both ends. Where the two meet with the smallest
    remainder the vector is largest, and it follows from there by one product a component.
    Values may be equal: the vector is made orthogonal to ``others`` (columns), and if
    nothing is left, the next meeting place is tried.
    """
    size = len(diagonal)
    squares = np.maximum(diagonal**2, np.finfo(float).tiny)
    lower = diagonal[:-1] * above / squares[:-1]
    tiny = max(TINY**2 * squares.max(), np.finfo(float).tiny)
    down, up = np.zeros(size), np.zeros(size)
    ahead, behind = np.zeros(size), np.zeros(size)
    s = -value
    for k in range(size):
        down[k] = s
        pivot = s + squares[k] or tiny
        if k < size - 1:
            ahead[k] = squares[k] * lower[k] / pivot
            s = ahead[k] * lower[k] * s - value
    p = squares[-1] - value
    up[-1] = p
    for k in range(size - 2, -1, -1):
        if squares[k] * lower[k] ** 2 + p == 0:
            p += tiny
        pivot = squares[k] * lower[k] ** 2 + p
        behind[k] = lower[k] * squares[k] / pivot
        p = p * squares[k] / pivot - value
        up[k] = p
    for meet in np.argsort(np.abs(down + up + value)):
        z = np.zeros(size)
        z[meet] = 1
        for k in range(meet - 1, -1, -1):
            z[k] = -ahead[k] * z[k + 1]
        for k in range(meet, size - 1):
            z[k + 1] = -behind[k] * z[k]
        z /= np.linalg.norm(z)
        left = z - others @ (others.T @ z)
        left -= others @ (others.T @ left)
        if np.linalg.norm(left) > 0.1:
            break
    return left / np.linalg.norm(left)


def principal_directions(r: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The right singular vectors of ``r`` (columns) for the largest singular values, these squared, and the sum of all."""
    diagonal, above, turn = bidiagonal(r)
    values = squared_singular_values(diagonal, above)
    values[values <= values[0] * (len(values) * TINY) ** 2 * 100] = 0
    found = np.zeros((len(values), 0))
    for value in values[:count]:
        found = np.column_stack([found, direction(diagonal, above, value, found)])
    return turn @ found, values[:count], float(values.sum())


def fit_whitening(grid: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """Learn from the distinct vectors of ``grid`` (see ``to_grid``), each length by itself."""
    fit = stored(grid.select("size", "x").distinct(), "whitening-fit")

    def count(_: int, rows: np.ndarray) -> np.ndarray:
        kind = np.int64 if float(np.abs(rows).max()) * len(rows) < LONG.max else object
        return np.append(len(rows), rows.astype(kind).sum(axis=0)).astype(object)

    sums = _sum_up(fit, count, "decimal(38,0)")
    found = {}
    for size, r in triangular_factors(fit, sums).items():
        n = int(sums[size][0])
        directions, values, total = principal_directions(r, components)
        found[size] = Whitening(n, sums[size][1:], directions, values / n, total / n)
    return found


def identity_errors(grid: DataFrame, model: dict[int, Whitening]) -> dict[int, float]:
    """How far the covariance of the whitened distinct vectors is from the identity, at the worst place."""

    def products(size: int, rows: np.ndarray) -> np.ndarray:
        white = np.nan_to_num(model[size].apply(rows))
        return np.append(white.sum(axis=0), white.T @ white)

    errors = {}
    for size, total in _sum_up(grid.select("size", "x").distinct(), products, "double").items():
        varies = model[size].variances > 0
        k, n = len(varies), model[size].n
        covariance = total[k:].reshape(k, k) / n - np.outer(total[:k], total[:k]) / n**2
        errors[size] = float(np.abs(covariance - np.eye(k))[np.ix_(varies, varies)].max(initial=0))
    return errors


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding) and each of the first ``components``
    directions: ``whitened``, its place there in standard deviations; ``n``, the distinct
    vectors learned from; ``deviation``, the sum over dimensions of (n * x - sum of x) ** 2, x
    being the vector on the grid; ``explained``, the direction's share of all variance; and
    ``identity_error``, how far the covariance of the whitened vectors is from the identity.

    Vectors that are null, empty or hold a null or non-finite component are left out.
    Repeated rows are learned from once and returned each. Vectors of each length
    are treated by themselves. ``whitened`` is null where the vectors don't vary, and
    ``deviation`` where a long can't hold it.
    """
    grid = stored(to_grid(vectors), "whitening-grid")
    model = fit_whitening(grid, components)
    errors = identity_errors(grid, model)

    def apply(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for size, rows, frame in _by_size(frames):
            one = model[size]
            white = one.apply(rows)
            k = white.shape[1]
            yield pd.DataFrame(
                {
                    "vec_id": frame["vec_id"].repeat(k),
                    "component": np.tile(np.arange(1, k + 1), len(frame)),
                    "n": one.n,
                    "deviation": pd.array(one.deviation(rows), "Int64").repeat(k),
                    "whitened": pd.array(white.ravel(), "Float64"),
                    "explained": np.tile(one.variances / one.trace if one.trace else np.zeros(k), len(frame)),
                    "identity_error": errors[size],
                }
            )

    return grid.mapInPandas(apply, f"{OUTPUT}, identity_error double")


def embedding_whitening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding in its four most telling uncorrelated components."""
    return whiten(read_table(spark, tables_dir, "embeddings"))
