"""Whitened leading components of embeddings, found by a block Jacobi-Davidson method.

The covariance matrix is never formed.  Spark multiplies it with a few vectors at a
time: every task centres its rows, multiplies, and sums.  The driver holds only
vectors of the embeddings' dimension.

``leading_components`` keeps a small orthonormal basis.  Each turn it solves the
eigenproblem inside the basis (Rayleigh-Ritz), locks pairs whose residual has reached
double precision, and widens the basis by the other pairs' corrections.  These come
from the projected correction equations, which MINRES solves for all open pairs in
step, so that one Spark job serves them all.

Entries become whole numbers, ``floor(256 * c)``, so that sums are exact and equal
vectors are recognised.  Components are fitted to each distinct vector once; copies
weigh nothing.  Rows without a vector, or with null, infinite or NaN entries, are left
out, and so are vectors of another length than most have.  Repeated rows each give
their own result.  Where the vectors span fewer dimensions than components are asked
for, there are fewer components; an empty table gives no rows.  Columns other than
``vec_id`` and ``embedding`` are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertlens.session import ship_package, stored

COMPONENTS = 4
SCALE = 256
TASK_BYTES = 4 << 20  # of vectors in a task of a product
RESIDUAL = 2e-14  # of the largest eigenvalue
INNER_STEPS = 3
FIRST_WIDTH = 10  # of the basis, for each component
MOST_WIDTH = 16
MOST_TURNS = 60

WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
            "identity_error double")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and the vector ``x`` of whole numbers, of the rows with a usable vector."""
    usable = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE))
    rows = embeddings.filter(F.col("embedding").isNotNull() & usable & (F.size("embedding") > 0)).select("vec_id", x.alias("x"))
    most = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.filter(F.size("x") == (most["length"] if most else 0))


def as_blocks(vectors: DataFrame, tasks: int) -> RDD:
    """The vectors as numpy matrices that executors keep, so that each of many products costs one short job of ``tasks`` tasks."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("x"))
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()), pa.array([x.shape[1]])], ["x", "size"])

    packed = vectors.select("x").coalesce(tasks).mapInArrow(pack, "x binary, size long").rdd
    return packed.map(lambda r: np.frombuffer(r["x"], np.int64).reshape(-1, r["size"])).persist(StorageLevel.MEMORY_AND_DISK)


def summed(blocks: RDD, work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of the arrays that ``work`` makes of all blocks."""
    return blocks.map(work).treeReduce(np.add)


def minres(product: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of symmetric systems, one for each column, all advanced together."""
    def divided(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.divide(a, b, out=np.zeros(np.broadcast(a, b).shape), where=np.abs(b) > 1e-300)

    found = np.zeros_like(right)
    beta = left = np.linalg.norm(right, axis=0)
    v, v_old = divided(right, beta), np.zeros_like(right)
    w = w_old = np.zeros_like(right)
    c = c_old = np.ones_like(beta)
    s = s_old = np.zeros_like(beta)
    for _ in range(steps):
        image = product(v)
        alpha = (v * image).sum(0)
        after = image - alpha * v - beta * v_old
        beta_new = np.linalg.norm(after, axis=0)
        corner = c * alpha - c_old * s * beta
        r1 = np.hypot(corner, beta_new)
        w_old, w = w, divided(v - s_old * beta * w_old - (s * alpha + c_old * c * beta) * w, r1)
        c_old, c, s_old, s = c, divided(corner, r1), s, divided(beta_new, r1)
        found = found + c * left * w
        left = -s * left
        v_old, v, beta = v, divided(after, beta_new), beta_new
    return found


def leading_components(product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, seed: int = 42) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and unit eigenvectors of the symmetric matrix behind ``product``."""
    wanted = min(wanted, size)
    locked, values = np.zeros((size, 0)), []
    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, min(size, FIRST_WIDTH * wanted))))[0]
    images = product(basis)
    for _ in range(MOST_TURNS):
        e, y = np.linalg.eigh((basis.T @ images + images.T @ basis) / 2)
        e, y = e[::-1], y[:, ::-1]
        is_open = wanted - len(values)
        ritz, image = basis @ y[:, :is_open], images @ y[:, :is_open]
        residual = image - ritz * e[:is_open]
        scale = max([*values, e[0]])
        whole = basis.shape[1] + len(values) == size  # the basis spans all that isn't locked
        done = np.linalg.norm(residual, axis=0) <= RESIDUAL * scale
        n = is_open if whole else int(np.argmin(np.append(done, False)))
        if n:
            locked, values = np.hstack([locked, ritz[:, :n]]), [*values, *e[:n]]
            basis, images = basis @ y[:, n:], images @ y[:, n:]
            if len(values) == wanted:
                order = np.argsort(values)[::-1]
                return np.array(values)[order], locked[:, order]
            continue
        kept = np.hstack([locked, ritz])

        def apart(t: np.ndarray, kept: np.ndarray = kept) -> np.ndarray:
            return t - kept @ (kept.T @ t)

        more = minres(lambda t: apart(product(apart(t)) - e[:is_open] * apart(t)), -apart(residual), INNER_STEPS)
        if basis.shape[1] + is_open > MOST_WIDTH * wanted:
            basis, images = basis @ y[:, :FIRST_WIDTH * wanted], images @ y[:, :FIRST_WIDTH * wanted]
        for _ in range(2):  # once more, for rounding
            more = more - locked @ (locked.T @ more)
            more = more - basis @ (basis.T @ more)
            more = np.linalg.qr(more / np.maximum(np.linalg.norm(more, axis=0), 1e-300))[0]
        more = more[:, :size - len(values) - basis.shape[1]]
        basis, images = np.hstack([basis, more]), np.hstack([images, product(more)])
    raise ArithmeticError(f"only {len(values)} of {wanted} components converged")


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every usable vector on the leading components, each scaled to variance one over the distinct vectors.

    ``deviation`` is the exact squared distance from the mean times n squared; null where that exceeds 64 bits.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    rows = whole_vectors(embeddings)
    fit = stored(rows.select("x").distinct(), "distinct-vectors")
    n, size = fit.agg(F.count("*"), F.max(F.size("x"))).first()
    if not n:
        return spark.createDataFrame([], WHITENED)
    blocks = as_blocks(fit, -(-8 * n * size // TASK_BYTES))
    sums = summed(blocks, lambda x: x.sum(0))
    mean = sums / n

    def product(vectors: np.ndarray) -> np.ndarray:
        def work(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ vectors)
        return summed(blocks, work) / n

    trace = summed(blocks, lambda x: np.array([((x - mean) ** 2).sum()]))[0] / n
    values, vectors = leading_components(product, len(sums), components)
    real = values > 1e-12 * trace
    if not real.any():
        blocks.unpersist()
        return spark.createDataFrame([], WHITENED)
    values, scaled = values[real], vectors[:, real] / np.sqrt(values[real])
    k = len(values)

    def covariance(x: np.ndarray) -> np.ndarray:
        w = (x - mean) @ scaled
        return w.T @ w

    error = float(np.abs(summed(blocks, covariance) / n - np.eye(k)).max())
    blocks.unpersist()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("x"))
                far = (((x - mean) * n) ** 2).sum(1) > 9e18
                deviation = ((n * x - sums) ** 2).sum(1)
                m = len(x)
                yield pa.RecordBatch.from_arrays([
                    batch.column("vec_id").take(pa.array(np.repeat(np.arange(m), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)),
                    pa.array(np.full(m * k, n)), pa.array(np.repeat(deviation, k), mask=np.repeat(far, k)), pa.array(((x - mean) @ scaled).ravel()),
                    pa.array(np.tile(values / trace, m)), pa.array(np.full(m * k, error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, WHITENED)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the four leading components."""
    return whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
