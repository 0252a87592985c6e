"""Embedding whitening: principal components of exact covariances, refined in higher precision.

Vectors are read as whole numbers on a grid of 1/256.  Sums over them are exact, so the
covariance does not depend on how rows are spread over tasks.  Each distinct vector counts once.

The d x d covariance is the only thing solved in one place.  Its eigenvectors are first computed
in single precision.  Ogita-Aishima iterations, which consist of matrix products alone, then double
the number of right digits each time, in the machine's longest floating-point type.  Where eigenvalues
lie too close together for that, their common subspace is right but the vectors in it are not: a small
eigenproblem within the subspace separates them, and the iterations go on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Grid steps per unit.
STEPS = 256
#: Integers up to this size are exact in double precision.
_EXACT = float(1 << 53)


def _clusters(values: np.ndarray, gap: float) -> list[np.ndarray]:
    """Places of eigenvalues (ascending order of value) that follow each other within ``gap``; singles are left out."""
    order = np.argsort(values)
    parts = np.split(order, np.flatnonzero(np.diff(values[order]) > gap) + 1)
    return [p for p in parts if len(p) > 1]


def refined_eigenvectors(matrix: np.ndarray, most_rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, in its own precision."""
    kind, size = matrix.dtype.type, len(matrix)
    scale = np.abs(matrix).max() if size else 0
    if not scale:
        return np.zeros(size, kind), np.eye(size, dtype=kind)
    a = matrix / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(kind)
    identity, smallest = np.eye(size, dtype=kind), 8 * np.finfo(kind).eps * np.sqrt((a * a).sum())

    def residuals() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        r, s = identity - x.T @ x, x.T @ (a @ x)
        return r, s, np.diag(s) / (1 - np.diag(r))

    best = np.inf
    for _ in range(most_rounds):
        for _ in range(2):
            x = x + x @ (identity - x.T @ x) / 2
        r, s, values = residuals()
        error = np.sqrt(((s - np.diag(np.diag(s))) ** 2).sum())
        if error <= smallest or error >= best / 2:  # no more digits to win
            break
        best = error
        # The subspace of close eigenvalues is sound already: solve the small problem inside it.
        for inside in _clusters(values, 4 * error):
            basis = x[:, inside]
            small = basis.T @ (a @ basis - values[inside].mean() * basis)
            spread = np.abs(small).max()
            if spread:
                x[:, inside] = basis @ np.linalg.eigh((small / spread).astype(np.float64))[1].astype(kind)
        r, s, values = residuals()
        apart = values[None, :] - values[:, None]
        # Equal but for rounding: any basis serves, and only orthogonality is restored.
        close = np.abs(apart) <= smallest
        x = x + x @ np.where(close, r / 2, (s + values[None, :] * r) / np.where(close, 1, apart))
    x = x / np.sqrt((x * x).sum(axis=0))
    values = np.diag(x.T @ (a @ x)) * scale
    order = np.argsort(-values, kind="stable")
    x = x[:, order]
    return values[order], x * np.where(x[np.abs(x).argmax(axis=0), np.arange(size)] < 0, -1, 1).astype(kind)


def on_grid(vector: str) -> Column:
    """The vector in whole grid steps, or NULL when it or one of its entries is NULL or not finite."""
    return F.expr(f"""if(exists(`{vector}`, c -> c IS NULL OR isnan(c) OR abs(c) = double('Infinity')) IS NOT FALSE, NULL,
                         transform(`{vector}`, c -> floor({STEPS} * cast(c AS double))))""")


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _sums(fit: DataFrame, size: int) -> tuple[int, list[int]]:
    """Number of vectors and exact sum of each dimension; one row a dimension is collected."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, high, low = 0, np.zeros(size, np.int64), np.zeros(size, np.int64)
        for batch in batches:
            x = _matrix(batch.column(0), size)
            n, high, low = n + len(x), high + (x >> 32).sum(axis=0), low + (x & 0xFFFFFFFF).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array([n] * size), pa.array(high), pa.array(low)], ["dim", "n", "high", "low"])

    rows = (fit.select("x").mapInArrow(run, "dim long, n long, high long, low long").groupBy("dim")
            .agg(F.sum("n").alias("n"), F.sum("high").alias("high"), F.sum("low").alias("low")).orderBy("dim").collect())
    return (rows[0]["n"] if rows else 0), [(r["high"] << 32) + r["low"] for r in rows]


def _covariance(fit: DataFrame, size: int, n: int, sums: list[int]) -> np.ndarray:
    """Covariance in the longest floating-point type.

    Vectors are centred on the whole numbers nearest to the means, products are summed exactly,
    and the remaining fraction of the means is taken off in whole numbers too."""
    centre = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size), np.longdouble)
        for batch in batches:
            y = (_matrix(batch.column(0), size) - centre).astype(np.float64)
            step = max(1, int(_EXACT // max(1.0, np.abs(y).max(initial=0) ** 2)))
            for start in range(0, len(y), step):
                part = y[start:start + step]
                total += part.T @ part
        high = total.astype(np.float64)
        low = (total - high).astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array([r.tobytes() for r in high]), pa.array([r.tobytes() for r in low])],
                                         ["dim", "high", "low"])

    def add(rows: pa.Table) -> pa.Table:
        total = sum((np.frombuffer(part.as_py(), np.float64).astype(np.longdouble) for name in ("high", "low") for part in rows[name]),
                    np.zeros(size, np.longdouble))
        high = total.astype(np.float64)
        return pa.table({"dim": rows["dim"][:1], "high": pa.array([high.tobytes()]), "low": pa.array([(total - high).astype(np.float64).tobytes()])})

    kind = "dim long, high binary, low binary"
    rows = fit.select("x").mapInArrow(run, kind).groupBy("dim").applyInArrow(add, kind).orderBy("dim").collect()
    whole = lambda data: np.array([int(v) for v in np.frombuffer(data, np.float64)], object)
    products = np.array([whole(r["high"]) + whole(r["low"]) for r in rows], object).reshape(size, size)
    rest = np.array([s - n * int(c) for s, c in zip(sums, centre)], object)
    scaled = n * products - rest[:, None] * rest[None, :]
    longest = np.frompyfunc(np.longdouble, 1, 1)
    return longest(scaled).astype(np.longdouble) / np.longdouble(n) / np.longdouble(n)


def _whitened(rows: DataFrame, id_kind: str, size: int, n: int, sums: list[int], axes: np.ndarray) -> DataFrame:
    """(id, deviation, z) of each row (id, x); ``axes`` are the components over the roots of their eigenvalues."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        largest = max(map(abs, sums), default=0)
        for batch in batches:
            x = _matrix(batch.column(1), size)
            reach = n * int(np.abs(x).max(initial=0)) + largest
            if size * reach * reach < 2**63:
                off = n * x - np.array(sums, np.int64)
                deviation = (off * off).sum(axis=1).tolist()
            else:
                off = n * x.astype(object) - np.array(sums, object)
                deviation = [d if d < 2**63 else None for d in (off * off).sum(axis=1)]
            z = off.astype(np.float64) / n @ axes
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(z) + 1, dtype=np.int32) * axes.shape[1]), pa.array(z.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(deviation, pa.int64()), lists], ["id", "deviation", "z"])

    return rows.select("id", "x").mapInArrow(run, f"id {id_kind}, deviation long, z array<double>")


def whiten(spark: SparkSession, vectors: DataFrame, work_dir: str, vector: str = "embedding", key: str = "vec_id", components: int = 4) -> DataFrame:
    """One row per usable vector and component: ``key``, ``component`` (from 1, largest variance first),
    ``n`` (distinct vectors), ``deviation``, ``whitened``, ``explained`` (share of all variance) and
    ``identity_error`` (how far the covariance of the whitened distinct vectors is from the identity).

    Vectors that are NULL, empty, or hold a NULL, NaN or infinite entry are dropped, and so are those
    whose length is not the most common one (of equally common ones, the longest).  Components
    without variance cannot be whitened and are left out, so a table of fewer than two distinct vectors gives no
    rows.  Repeated rows are each returned but count once in the statistics.  ``deviation`` is the exact
    sum of (n * x - sum)^2 over the dimensions, with x in grid steps; NULL where that exceeds a long.
    Other columns are not read.
    """
    id_kind = vectors.schema[key].dataType.simpleString()
    rows = vectors.select(F.col(key).alias("id"), on_grid(vector).alias("x")).filter("size(x) > 0")
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = lengths["size"] if lengths else 0
    rows = rows.filter(F.size("x") == size)
    rows.select("x").distinct().write.parquet(f"{work_dir}/distinct")
    fit = spark.read.parquet(f"{work_dir}/distinct")
    n, sums = _sums(fit, size) if size else (0, [])
    covariance = _covariance(fit, size, n, sums) if n else np.zeros((0, 0), np.longdouble)
    values, axes = refined_eigenvectors(covariance)
    variance = np.trace(covariance)
    used = min(components, int(np.count_nonzero(values > 1e-15 * variance)))
    axes = (axes[:, :used] / np.sqrt(values[:used])).astype(np.float64)

    error = None
    if used:
        white = _whitened(fit.select(F.lit(0).alias("id"), "x"), "int", size, n, sums, axes)
        pairs = [(i, j) for i in range(used) for j in range(i + 1)]
        sums_of = white.agg(*[F.sum(F.col("z")[i]).alias(f"s{i}") for i in range(used)],
                            *[F.sum(F.col("z")[i] * F.col("z")[j]).alias(f"p{i}_{j}") for i, j in pairs]).first()
        error = max(abs(sums_of[f"p{i}_{j}"] / n - sums_of[f"s{i}"] / n * sums_of[f"s{j}"] / n - (i == j)) for i, j in pairs)
    shares = F.array(*[F.lit(float(v / variance)) for v in values[:used]]).cast("array<double>")
    return (_whitened(rows, id_kind, size, n, sums, axes)
            .select(F.col("id").alias(key), F.posexplode("z").alias("at", "whitened"), "deviation")
            .select(key, (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("at")).alias("explained"), F.lit(error).cast("double").alias("identity_error")))
