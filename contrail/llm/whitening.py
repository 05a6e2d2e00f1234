"""Whitening of embeddings: uncorrelated components of unit variance.

Spark finds the distinct vectors, their sums and their covariance; only matrices of
dimension x dimension reach Spark's driver.  There the covariance is split by
spectral divide and conquer: the polar factor of the shifted matrix gives the
projector on the eigenvectors above the shift, and both parts are split again.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors are rounded down to multiples of 1 / STEPS, so that sums are exact.
STEPS = 256
EPS = np.finfo(float).eps
_SAFE = 1 << 62


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix by QR-based dynamically weighted Halley steps."""
    x = a / np.linalg.norm(a)
    least = EPS / 4  # a lower bound of the smallest singular value
    identity = np.eye(len(a))
    for _ in range(12):
        square = least * least
        d = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + d)
        wa = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(wc) * x, identity]))
        step = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[: len(a)] @ q[len(a) :].T
        step = (step + step.T) / 2
        moved = np.linalg.norm(step - x)
        x = step
        least = min(least * (wa + wb * square) / (1 + wc * square), 1.0)
        if 1 - least < 8 * EPS and moved < 1e-9:
            break
    return x


def _split(a: np.ndarray, scale: float) -> np.ndarray:
    """An orthogonal basis of eigenvectors; what is off the diagonal below ``scale`` counts as zero."""
    n = len(a)
    if n == 1 or np.abs(a - np.diag(a.diagonal())).max() <= scale:
        return np.eye(n)
    mean = a.trace() / n
    spread = np.linalg.norm(a - mean * np.eye(n)) / np.sqrt(n)
    best = None
    # An eigenvalue at the shift belongs to neither side, so other shifts are tried.
    for shift in (0, 0.11, -0.13, 0.23, -0.29, 0.41, -0.43):
        above = (polar_factor(a - (mean + shift * spread) * np.eye(n)) + np.eye(n)) / 2
        k = round(above.trace())
        if not 0 < k < n:
            continue
        basis = np.random.default_rng(n).standard_normal((n, k))
        for _ in range(2):
            basis, _ = np.linalg.qr(above @ basis)
        basis, _ = np.linalg.qr(basis, mode="complete")
        error = np.abs(basis[:, k:].T @ a @ basis[:, :k]).max()
        if best is None or error < best[0]:
            best = error, basis, k
        if error <= 8 * scale:
            break
    if best is None:
        return np.eye(n)
    _, basis, k = best
    parts = [basis[:, :k], basis[:, k:]]
    inner = [part.T @ a @ part for part in parts]
    return np.hstack([part @ _split((b + b.T) / 2, scale) for part, b in zip(parts, inner)])


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors as rows."""
    basis = _split(covariance, EPS * np.linalg.norm(covariance))
    values = np.einsum("ij,ik,kj->j", basis, covariance, basis)
    order = np.argsort(-values, kind="stable")
    return values[order], basis[:, order].T


class Whitening(NamedTuple):
    """A fitted whitening: ``rows`` maps a centred vector to its components."""

    n: int
    sums: list[int]
    variances: np.ndarray
    total_variance: float
    rows: np.ndarray
    identity_error: float | None


def to_steps(vectors: DataFrame, column: str) -> DataFrame:
    """All columns and ``steps``, the vector as whole numbers of steps; unusable vectors are dropped.

    Those are null, empty, hold null or non-finite entries, or differ in length from most others.
    """
    finite = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = vectors.where(F.col(column).isNotNull() & finite & (F.size(column) > 0))
    usual = usable.groupBy(F.size(column).alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    usable = usable.where(F.size(column) == (usual["d"] if usual else 0))
    return usable.withColumn("steps", F.transform(column, lambda c: F.floor(c.cast("double") * STEPS)))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["steps"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _largest(x: np.ndarray) -> int:
    return max(int(x.max()), -int(x.min()))


def _from_mean(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """n times the distance from the mean, exact: Python's integers take over where 64 bits don't do."""
    if _largest(x) * n + max(abs(s) for s in sums) < _SAFE:
        return x * n - sums.astype(np.int64)
    return x.astype(object) * n - sums


def _sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """Number of vectors and sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch)
                total = (x if _largest(x) * len(x) < _SAFE else x.astype(object)).sum(axis=0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(len(total)), pa.int32()), pa.array([len(x)] * len(total), pa.int64()),
                     pa.array([int(t) for t in total], pa.decimal128(38, 0))],
                    ["dimension", "n", "total"],
                )

    parts = vectors.mapInArrow(add, "dimension int, n bigint, total decimal(38,0)")
    rows = parts.groupBy("dimension").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("dimension").collect()
    return (rows[0]["n"] if rows else 0), [int(r["total"]) for r in rows]


def _covariance(vectors: DataFrame, n: int, sums: list[int], rows: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the vectors, or of their components by ``rows``; each task adds up its own."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = None
        for batch in batches:
            if batch.num_rows:
                centred = _from_mean(_matrix(batch), n, np.array(sums, object)).astype(float) / n
                values = centred if rows is None else centred @ rows.T
                own = values.T @ values + (0 if own is None else own)
        if own is not None:
            i, j = np.indices(own.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(own.ravel())], ["i", "j", "value"])

    cells = vectors.mapInArrow(multiply, "i bigint, j bigint, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()
    size = len(sums) if rows is None else len(rows)
    covariance = np.zeros((size, size))
    covariance[cells["i"], cells["j"]] = cells["value"] / n
    return (covariance + covariance.T) / 2


def fit_whitening(stepped: DataFrame, components: int | None = None) -> Whitening | None:
    """Fit on every distinct vector of ``steps`` once; None without vectors.

    Components without variance are left out.
    """
    distinct = stepped.select("steps").distinct().checkpoint()
    n, sums = _sums(distinct)
    if not n:
        return None
    covariance = _covariance(distinct, n, sums)
    variances, vectors = principal_components(covariance)
    total = float(covariance.trace())
    keep = variances > EPS * len(sums) * total
    variances, vectors = variances[keep][:components], vectors[keep][:components]
    rows = vectors / np.sqrt(variances)[:, None]
    error = None
    if len(rows):
        error = float(np.abs(_covariance(distinct, n, sums, rows) - np.eye(len(rows))).max())
    return Whitening(n, sums, variances, total, rows, error)


def whiten(stepped: DataFrame, model: Whitening) -> DataFrame:
    """vec_id, deviation and whitened of every row of vec_id and ``steps``.

    ``deviation`` is the squared distance from the mean in steps, times n squared, exact;
    null beyond 38 digits.  ``whitened`` has one value for each component of the model.
    """
    shared = stepped.sparkSession.sparkContext.broadcast((model.n, np.array(model.sums, object), model.rows))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, rows = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            apart = _from_mean(_matrix(batch), n, sums)
            if _largest(apart) ** 2 * len(sums) >= _SAFE:
                apart = apart.astype(object)
            squares = [int(s) if s < 10**38 else None for s in (apart * apart).sum(axis=1)]
            values = (apart.astype(float) / n) @ rows.T
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array(squares, pa.decimal128(38, 0)), pa.array(list(values), pa.list_(pa.float64()))],
                ["vec_id", "deviation", "whitened"],
            )

    rows = stepped.select(F.col("vec_id").cast("long").alias("vec_id"), "steps")
    return rows.mapInArrow(project, "vec_id bigint, deviation decimal(38,0), whitened array<double>")


def whiten_embeddings(vectors: DataFrame, column: str = "embedding", components: int | None = None) -> DataFrame:
    """Whitened components of all embeddings: vec_id, component (from 1), n, deviation, whitened, explained and identity_error.

    ``n`` is the number of distinct vectors fitted on, ``explained`` the component's
    share of the variance, ``identity_error`` how far the covariance of the whitened
    vectors is from the identity.  Repeated rows count once in the fit and each get
    their rows.  Unusable vectors (see ``to_steps``) are dropped.  Where there are fewer components with
    variance than asked for, the others have null ``whitened`` and ``explained`` 0, or null if all vectors are equal.
    An empty table gives no rows.
    """
    stepped = to_steps(vectors, column)
    model = fit_whitening(stepped, components)
    if model is None:
        model = Whitening(0, [], np.empty(0), 0.0, np.empty((0, 0)), None)
    count = min(components or len(model.sums), len(model.sums))
    shares = model.variances / model.total_variance if model.total_variance else np.empty(0)
    filler = 0.0 if model.total_variance else None
    facts = [(float(shares[i]) if i < len(shares) else filler) for i in range(count)]
    explained = F.array(*[F.lit(f).cast("double") for f in facts]).cast("array<double>")
    numbers = F.sequence(F.lit(1), F.lit(count)) if count else F.array().cast("array<int>")
    return whiten(stepped, model).select("vec_id", "deviation", "whitened", F.explode(numbers).alias("component")).select(
        "vec_id", "component", F.lit(model.n).cast("long").alias("n"), "deviation",
        F.get("whitened", F.col("component") - 1).alias("whitened"),
        F.get(explained, F.col("component") - 1).alias("explained"),
        F.lit(model.identity_error).cast("double").alias("identity_error"),
    )
