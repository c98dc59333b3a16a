"""Whitening of embedding vectors: new coordinates of unit variance without correlation.

The covariance matrix is never formed, as that would square the rounding errors.  Every task
centres its rows and reduces them, block by block, to the triangular factor R of a QR
factorisation; these factors are reduced again until a few are left, each as large as the
square of the dimension, whatever the number of rows.  The principal components are the right
singular vectors of R.  R is brought to bidiagonal form with Householder reflections, the
differential qd algorithm finds the singular values to nearly full relative precision, and twisted
factorisations give the vector of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphsets.llm.texts import map_batches

#: Numbers that a task holds in one block of rows.
BLOCK_NUMBERS = 1 << 20
#: Tasks that combine the factors of all others.
COMBINERS = 8

EPS = np.finfo(float).eps


def usable(vector: Column) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    return F.coalesce(F.forall(vector, finite), F.lit(False)) & (F.size(vector) > 0)


def whiten(vectors: DataFrame, components: int, key: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, dict]:
    """``key, deviation, whitened`` for every usable vector, and ``n, explained, identity_error``.

    ``whitened`` is an array of the vector's coordinates along the ``components`` directions of
    greatest variance, which is 1 along each.  ``deviation`` is the squared distance between the vector and the
    mean, times n squared; for vectors of 64-bit integers it is exact, if it fits in one.
    ``explained`` holds the share of the variance that each direction had, and ``identity_error`` the largest
    difference between the covariance of all ``whitened`` and the identity matrix.

    Vectors that are null, empty or hold null, infinite or undefined numbers are left out, and so are those of
    another length than most (of the longer, if two lengths are equally common).  There are fewer directions where vectors vary in
    fewer, and none if all are equal; repeated rows count each time.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("x")).where(usable(F.col(vector)))
    top = rows.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    d, n = (top["d"], top["count"]) if top else (0, 0)
    rows = rows.where(F.size("x") == d)
    total = _sums(rows.select("x"), d)
    centred = lambda x: (n * x - total) / n  # exact up to the division, for integers
    r = _factor(rows.select("x"), d, centred)
    values, directions = _components(r, components)
    scale = directions / np.sqrt(values / max(n, 1))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, deviation {_type(rows)}, whitened array<double>"

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _matrices(batches, d):
            away = n * x - total
            found = ((away / n) @ scale).ravel()
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * scale.shape[1], pa.int32()), pa.array(found))
            yield pa.RecordBatch.from_arrays([part["key"], pa.array((away * away).sum(axis=1)), lists], ["key", "deviation", "whitened"])

    whitened = map_batches(rows, project, schema)
    facts = {"n": n, "explained": (values / max((r * r).sum(), 1e-300)).tolist(), "identity_error": _identity_error(whitened, len(values), n)}
    return whitened.withColumnRenamed("key", key), facts


def _type(rows: DataFrame) -> str:
    return "long" if rows.schema["x"].dataType.elementType.typeName() in ("long", "integer", "short", "byte") else "double"


def _matrices(batches: Iterator[pa.RecordBatch], d: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The vectors of column ``x`` as matrices of bounded size, with their rows."""
    step = max(1, BLOCK_NUMBERS // d) if d else 1
    for batch in batches:
        for at in range(0, batch.num_rows, step):
            part = batch.slice(at, step)
            x = pc.list_flatten(part["x"]).to_numpy(zero_copy_only=False).reshape(-1, d)
            yield part, x.astype(np.int64 if x.dtype.kind == "i" else np.float64)


def _sums(rows: DataFrame, d: int) -> np.ndarray:
    """The sum of all vectors; a row for each dimension reaches the driver."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((x.sum(axis=0) for _, x in _matrices(batches, d)), start=0)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(d)), pa.array(total)], ["i", "total"])

    kind = _type(rows)
    found = map_batches(rows, add, f"i long, total {kind}").groupBy("i").sum("total").collect()
    total = np.zeros(d, np.int64 if kind == "long" else np.float64)
    for i, value in found:
        total[i] = value
    return total


def _factor(rows: DataFrame, d: int, centred) -> np.ndarray:
    """R of a QR factorisation of all centred rows."""
    def stacked(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, d))
        for block in blocks:
            r = np.linalg.qr(np.vstack([r, block]), "r")
        if len(r):
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes()], pa.binary())], ["r"])

    matrix = lambda r: np.frombuffer(r, np.float64).reshape(-1, d)
    reduce_rows = lambda batches: stacked(centred(x) for _, x in _matrices(batches, d))
    reduce_factors = lambda batches: stacked(matrix(r.as_py()) for batch in batches for r in batch["r"])
    parts = map_batches(map_batches(rows, reduce_rows, "r binary").repartition(COMBINERS), reduce_factors, "r binary").collect()
    return np.linalg.qr(np.vstack([np.zeros((d, d)), *[matrix(p.r) for p in parts]]), "r") if d else np.zeros((0, 0))


def _identity_error(whitened: DataFrame, k: int, n: int) -> float:
    """The largest entry of the covariance of the whitened vectors minus the identity."""
    if not k:
        return 0.0

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k))
        for batch in batches:
            w = pc.list_flatten(batch["whitened"]).to_numpy(zero_copy_only=False).reshape(-1, k)
            total += np.vstack([w.T @ w, w.sum(axis=0)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["i", "total"])

    total = np.zeros((k + 1) * k)
    for i, value in map_batches(whitened.select("whitened"), add, "i long, total double").groupBy("i").sum("total").collect():
        total[i] = value
    products, mean = total[:k * k].reshape(k, k) / n, total[k * k:] / n
    return float(np.abs(products - np.outer(mean, mean) - np.eye(k)).max())


def _components(r: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest squared singular values of ``r`` that are not just rounding, falling, and a
    column for the right singular vector of each."""
    a, b, turned = bidiagonal(r)
    values = singular_squares(a, b)
    values = values[values > (EPS * len(r)) ** 2 * values[0]][:most] if len(values) and values[0] > 0 else values[:0]
    return values, turned @ singular_vectors(a, b, values)


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``a, b, v``: the square matrix ``r`` is U B v' for the upper bidiagonal B with diagonal ``a`` and
    ``b`` above it, U and v being orthogonal.  One Householder reflection clears each column and row."""
    m, d = r.copy(), len(r)
    v = np.eye(d)

    def mirror(x: np.ndarray) -> np.ndarray:
        u = x.copy()
        u[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(u)
        return u / size if size else u

    for k in range(d):
        u = mirror(m[k:, k])
        m[k:, k:] -= 2 * np.outer(u, u @ m[k:, k:])
        if k < d - 2:
            u = mirror(m[k, k + 1:])
            m[k:, k + 1:] -= 2 * np.outer(m[k:, k + 1:] @ u, u)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ u, u)
    return np.diag(m).copy(), np.diag(m, 1).copy(), v


def singular_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The squared singular values of a bidiagonal matrix, falling, by dqds.

    A step without shift also yields the trace of the inverse, whose reciprocal never
    exceeds the smallest value left; it is the shift of the next step, so no step fails.
    """
    if not len(a) or not max(np.abs(a).max(), np.abs(b).max(initial=0)):
        return np.zeros(len(a))
    least = (EPS ** 2 * max(np.abs(a).max(), np.abs(b).max(initial=0))) ** 2
    q, e = np.maximum(a * a, least).tolist(), (b * b).tolist()
    found, shift = [], 0.0
    while q:
        if len(q) == 1 or e[-1] <= EPS ** 2 * (shift + q[-1]):
            found.append(shift + q.pop())
            del e[-1:]
            continue
        q, e, inverse = _qd_step(q, e, 0.0)
        step = (1 - 4 * EPS * len(q)) / inverse
        if step > EPS * shift / 4:
            moved = _qd_step(q, e, step)
            if moved[2] > 0:
                q, e, shift = moved[0], moved[1], shift + step
    return np.array(sorted(found, reverse=True))


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float]:
    """The qd array of the matrix less ``shift``, and the sum of the reciprocals of its pivots
    (-1 if one is not positive)."""
    d, inverse, new_q, new_e = q[0] - shift, 0.0, [], []
    for i, below in enumerate(e):
        if d <= 0:
            return q, e, -1.0
        inverse += 1 / d
        new_q.append(d + below)
        ratio = q[i + 1] / new_q[-1]
        new_e.append(below * ratio)
        d = d * ratio - shift
    if d <= 0:
        return q, e, -1.0
    return [*new_q, d], new_e, inverse + 1 / d


def singular_vectors(a: np.ndarray, b: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """A column for the right singular vector of each of ``squares``, which fall.

    For a value s, B'B - s is factored from the top and from the bottom.  Joined at row k,
    where the remainder is smallest, both factors give the vector without solving anything.
    Vectors of values that agree in nearly all digits are made orthogonal, from another row if need be.
    """
    n = len(a)
    if not len(squares):
        return np.zeros((n, 0))
    least = EPS ** 2 * max(np.abs(a).max(initial=0), np.abs(b).max(initial=0))
    a = np.where(np.abs(a) < least, least, a)
    pivot, low = a * a, b / a[:-1]
    out = np.zeros((n, len(squares)))
    for j, s in enumerate(squares):
        down, up, top, bottom = np.zeros(n), np.zeros(n), np.full(n, -s), np.zeros(n)
        for i in range(n - 1):
            down[i] = low[i] * pivot[i] / ((top[i] + pivot[i]) or EPS * s)
            top[i + 1] = down[i] * low[i] * top[i] - s
        bottom[-1] = pivot[-1] - s
        for i in range(n - 2, -1, -1):
            ratio = pivot[i] / ((pivot[i] * low[i] ** 2 + bottom[i + 1]) or EPS * s)
            up[i] = low[i] * ratio
            bottom[i] = bottom[i + 1] * ratio - s
        near = [i for i in range(j) if squares[i] - s <= 1e-9 * s]
        for k in np.argsort(np.abs(top + bottom + s), kind="stable"):
            z = np.zeros(n)
            z[k] = 1
            for i in range(k - 1, -1, -1):
                z[i] = -down[i] * z[i + 1]
            for i in range(k, n - 1):
                z[i + 1] = -up[i] * z[i]
            z /= np.linalg.norm(z)
            for _ in range(2):
                z -= out[:, near] @ (out[:, near].T @ z)
            if np.linalg.norm(z) > 0.1:
                break
        out[:, j] = z / np.linalg.norm(z)
    return out
