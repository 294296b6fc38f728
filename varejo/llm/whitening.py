"""Whitening of embeddings by Chebyshev-filtered subspace iteration.

The leading components of the covariance are found without ever building it.  A block of
trial directions ``Q`` is multiplied with the covariance in passes over the data: every task
adds up ``XᵀXQ`` of its centred vectors, and only these small sums meet.

1. A few single-direction passes (Lanczos) bound the spectrum from below.
2. A Chebyshev polynomial of the covariance, applied by its three-term recurrence with one
   pass a step, damps the part of the spectrum that is not wanted and lets the rest grow.
3. QR makes the block orthonormal again, and Rayleigh-Ritz turns it towards the eigenvectors.
4. The residuals bound the error of every component.  Filtering goes on until they reach
   double precision, or stop shrinking.

Vectors are whole numbers, so their sums are exact in whatever order tasks finish, and every
vector is centred before it is multiplied.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from math import acosh

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varejo.llm.common import stored
from varejo.sources.tables import read_table

COMPONENTS = 8
LANCZOS_STEPS = 10
# Growth of the first direction over the last wanted one in one filter; more would drown it in rounding errors.
GROWTH = 1e8
STEPS = 12
PRECISION = 4 * np.finfo(float).eps

_BLOCK_BYTES = 4 << 20
_RESULT = "id long, deviation decimal(38,0), whitened array<double>"


class _Centre:
    """The exact mean of whole-number vectors, from their number and their sums."""

    def __init__(self, n: int, sums: list[int]):
        self.n, self.sums = n, sums
        self.whole = np.array([s // n for s in sums], np.int64)
        self.rest = np.array([s % n / n for s in sums])

    def of(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.whole) - self.rest

    def deviations(self, vectors: np.ndarray) -> list[Decimal]:
        """Exact sum over dimensions of ``(n*x - sum)²``."""
        near = vectors - self.whole
        rests = [s % self.n for s in self.sums]
        largest = self.n * (int(np.abs(near).max(initial=0)) + 1)
        kind = np.int64 if largest**2 * max(len(rests), 1) < 1 << 63 else object
        apart = near.astype(kind) * self.n - np.array(rests, kind)
        return [Decimal(int(d)) for d in (apart * apart).sum(axis=1)]


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors in binary blocks, which later passes read at once."""
    for batch in batches:
        column = batch.column(0)
        if not len(column):
            continue
        vectors = column.flatten().to_numpy().reshape(len(column), -1)
        size = max(1, _BLOCK_BYTES // (8 * max(vectors.shape[1], 1)))
        blocks = [vectors[i : i + size].tobytes() for i in range(0, len(vectors), size)]
        yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.binary())], names=["block"])


def _summed(blocks: DataFrame, rows: int, columns: int, per_block) -> np.ndarray:
    """Sum over all blocks of a ``rows`` by ``columns`` matrix made of each block's vectors."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((rows, columns))
        for batch in batches:
            for block in batch.column(0).to_pylist():
                total += per_block(np.frombuffer(block, np.int64))
        cells = [pa.array(np.arange(total.size, dtype=np.int64)), pa.array(total.ravel())]
        yield pa.RecordBatch.from_arrays(cells, names=["cell", "value"])

    cells = blocks.mapInArrow(task, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(rows * columns)
    total[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return total.reshape(rows, columns)


class _Covariance:
    """The covariance as an operator: each product is one pass over the data."""

    def __init__(self, blocks: DataFrame, centre: _Centre):
        self.blocks, self.centre, self.size = blocks, centre, len(centre.sums)

    def __matmul__(self, directions: np.ndarray) -> np.ndarray:
        centre, size = self.centre, self.size

        def product(values: np.ndarray) -> np.ndarray:
            vectors = centre.of(values.reshape(-1, size))
            return vectors.T @ (vectors @ directions)

        return _summed(self.blocks, size, directions.shape[1], product) / centre.n


def _bounds(covariance: _Covariance, start: np.ndarray) -> tuple[float, float]:
    """A lower bound of the spectrum and its rough middle, from a few Lanczos steps."""
    basis, before, alphas, betas = [start / np.linalg.norm(start)], 0.0, [], []
    for _ in range(min(LANCZOS_STEPS, covariance.size)):
        ahead = (covariance @ basis[-1][:, None])[:, 0]
        alphas.append(float(basis[-1] @ ahead))
        for own in basis * 2:  # twice, against rounding errors
            ahead -= (own @ ahead) * own
        before = float(np.linalg.norm(ahead))
        betas.append(before)
        if before <= PRECISION * max(alphas):
            break
        basis.append(ahead / before)
    inner = np.diag(alphas) + np.diag(betas[:-1], 1) + np.diag(betas[:-1], -1)
    values, vectors = np.linalg.eigh(inner)
    return max(0.0, float(values[0] - before * abs(vectors[-1, 0]))), float(np.median(values))


def _filtered(covariance: _Covariance, block: np.ndarray, image: np.ndarray, low: float, high: float, steps: int) -> np.ndarray:
    """The Chebyshev polynomial of degree ``steps`` that is small from ``low`` to ``high``, applied to a block."""
    centre, half = (low + high) / 2, (high - low) / 2
    before, now = block, (image - centre * block) / half
    for _ in range(steps - 1):
        before, now = now, 2 / half * (covariance @ now - centre * now) - before
        scale = np.abs(now).max(axis=0)
        before, now = before / scale, now / scale
    return now


def leading_components(covariance: _Covariance, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns."""
    size = covariance.size
    width = min(size, 3 * wanted + 8)
    pick = np.random.default_rng(7)
    low, high = _bounds(covariance, pick.standard_normal(size))
    block = np.linalg.qr(pick.standard_normal((size, width)))[0]
    error = np.inf
    while True:
        image = covariance @ block
        inner = block.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residuals = np.linalg.norm(image - block * values, axis=0)[:wanted].max()
        if width == size or residuals <= PRECISION * values[0] or residuals > error / 2 and error < 1e-9 * values[0]:
            return values[:wanted], block[:, :wanted]
        error = residuals
        high = values[-1] if values[-1] > low else high
        high = max(high, low + 1e-6 * values[0])  # few vectors leave directions without any variance
        half = (high - low) / 2
        first, last = (acosh(max(1.0, (v - low) / half - 1)) for v in (values[0], values[wanted - 1]))
        steps = STEPS if first <= last else int(np.clip(np.log(GROWTH) / (first - last), 2, STEPS))
        block = np.linalg.qr(_filtered(covariance, block, image, low, high, steps))[0]


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: ``id, component, n, deviation, whitened, explained, identity_error``.

    ``vectors`` has two columns, an id and an array of whole numbers.  ``component`` counts
    from 1 by falling variance, ``whitened`` is the centred vector's coordinate on it in
    standard deviations, and ``explained`` the component's share of the variance.
    ``deviation`` is ``n²`` times the squared distance to the mean, exact.  ``identity_error``
    is the largest entry in which the covariance of the results differs from the identity.

    NULL vectors, vectors with NULL entries and those of another length than most (of equally
    frequent lengths, the longest counts) are left out.  Repeated rows count each time.
    Components without variance are not returned: equal vectors, or none, give no rows.
    """
    spark = vectors.sparkSession
    own, vector = vectors.columns
    rows = vectors.select(F.col(own).alias("id"), F.col(vector).cast("array<long>").alias("x"))
    rows = rows.where(F.col("x").isNotNull() & ~F.exists("x", F.isnull))
    length = rows.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    empty = spark.createDataFrame([], f"{_RESULT}, n long, explained array<double>, identity_error double")
    size = length["d"] if length else 0
    if not size:
        return _by_component(empty)
    rows = stored(rows.where(F.size("x") == size), "whitening-vectors")
    blocks = stored(rows.select("x").mapInArrow(_packed, "block binary"), "whitening-blocks")
    sums = rows.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("s"), F.count("*").alias("n"))
    sums = sorted(sums.collect())
    centre = _Centre(sums[0]["n"], [int(row["s"]) for row in sums])
    covariance = _Covariance(blocks, centre)

    trace = _summed(blocks, 1, 1, lambda values: (centre.of(values.reshape(-1, size)) ** 2).sum().reshape(1, 1))[0, 0] / centre.n
    if not trace:
        return _by_component(empty)
    values, directions = leading_components(covariance, min(components, size))
    used = values > size * PRECISION * values[0]
    values, directions = values[used], directions[:, used]
    scaled = directions / np.sqrt(values)

    def products(block: np.ndarray) -> np.ndarray:
        found = centre.of(block.reshape(-1, size)) @ scaled
        return np.concatenate([found.T @ found, found.sum(axis=0)[None, :]])

    moments = _summed(blocks, len(values) + 1, len(values), products) / centre.n
    spread = moments[:-1] - np.outer(moments[-1], moments[-1])
    error = float(np.abs(spread - np.eye(len(values))).max())

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("x").flatten().to_numpy().reshape(-1, size)
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(centre.deviations(found), pa.decimal128(38, 0)),
                pa.array(list(centre.of(found) @ scaled), pa.list_(pa.float64())),
            ], names=["id", "deviation", "whitened"])

    result = rows.mapInArrow(projected, _RESULT.replace("id long", f"id {rows.schema['id'].dataType.simpleString()}"))
    explained = F.array(*[F.lit(float(v / trace)) for v in values])
    return _by_component(result.select("*", F.lit(centre.n).cast("long").alias("n"), explained.alias("explained"), F.lit(error).alias("identity_error")))


def _by_component(rows: DataFrame) -> DataFrame:
    each = rows.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "own"))
    return each.select("id", (F.col("at") + 1).alias("component"), "n", "deviation", "own.whitened", "own.explained", "identity_error")


def stepped(entry: Column, resolution: int) -> Column:
    """An entry in whole steps of ``1/resolution``, rounded down."""
    return F.floor(entry.cast("double") * resolution).cast("long")


def embeddings_whitened(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight whitened components of all embeddings, whose entries are read in steps of 1/1024.

    Rows whose vector is NULL or has NULL, non-finite or 64-bit-exceeding entries are left out.
    ``deviation`` is NULL where it exceeds 64 bits.
    """
    rows = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = F.transform("embedding", lambda c: F.try_add(stepped(c, 1024), F.lit(100_000)))
    found = whitened(rows.where(finite).select("vec_id", steps.alias("steps")), COMPONENTS)
    return found.withColumnRenamed("id", "vec_id").withColumn("deviation", F.col("deviation").try_cast("long"))
