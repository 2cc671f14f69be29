"""Whiten embeddings along their leading principal components.

The components are singular vectors of the centred vectors, one row each, found
by Golub-Kahan-Lanczos bidiagonalisation.  Only products with the rows run on
Spark, one pass a step: X v makes the next left vector and Xᵀ u the next right
one.  Left vectors are as long as the table, so they are never stored: each is a
combination of the columns, and a row computes its own entries.  The driver
holds numbers in proportion to the dimensions, never to the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.scratch import stored

COMPONENTS = 4
STEPS_PER_UNIT = 256
CONVERGED = 1e-14

# (Xᵀu, Uᵀu, u·u) for u = Xz and earlier left vectors U = XC, from z and C.
Products = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, float]]


def next_direction(candidate: np.ndarray, found: np.ndarray, least: float, random: np.random.Generator) -> tuple[float, np.ndarray]:
    """The unit vector along the part of ``candidate`` outside of ``found``, with its length.

    If there is no such part, the length is 0 and the direction any new one.
    """
    for _ in range(2):
        candidate = candidate - found @ (found.T @ candidate)
    length = float(np.linalg.norm(candidate))
    if length > least:
        return length, candidate / length
    candidate = random.normal(size=len(candidate))
    for _ in range(3):
        candidate = candidate - found @ (found.T @ candidate)
        candidate /= np.linalg.norm(candidate)
    return 0.0, candidate


def leading_components(products: Products, dimensions: int, energy: float, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest squared singular values of a matrix X, and their right vectors as columns.

    ``energy`` is the sum of X's squared entries.  Steps go on until the wanted
    vectors have converged and what is left of the energy is too small to hide
    another one as large, such as the second of two equal values.
    """
    random = np.random.default_rng(11)
    least = np.sqrt(energy) * 1e-15 * dimensions
    _, start = next_direction(np.zeros(dimensions), np.zeros((dimensions, 0)), 0.0, random)
    right, left, images = start[:, None], np.zeros((dimensions, 0)), np.zeros((dimensions, 0))
    diagonal, above = [], []
    for step in range(1, dimensions + 1):
        z = right[:, -1] - (above[-1] * left[:, -1] if above else 0)
        image, overlap, square = products(z, left)
        z, image = z - left @ overlap, image - images @ overlap
        length = np.sqrt(max(0.0, square - overlap @ overlap))
        # A row space that is used up gives no further left vector; its column of zeros stands for one.
        scale = 1 / length if length > least else 0.0
        diagonal.append(length if scale else 0.0)
        left, images = np.column_stack([left, z * scale]), np.column_stack([images, image * scale])
        bidiagonal = np.diag(diagonal) + (np.diag(above, 1) if above else 0)
        rows, values, columns = np.linalg.svd(bidiagonal)
        if step == dimensions:
            break
        beyond, direction = next_direction(images[:, -1], right, least, random)
        rest = energy - (bidiagonal**2).sum()
        if step >= wanted:
            missing = beyond * np.abs(rows[-1, :wanted]).max()
            if missing <= CONVERGED * values[0] and rest < values[wanted - 1] ** 2 * (1 - 1e-9):
                break
        above.append(beyond)
        right = np.column_stack([right, direction])
    return values[:wanted] ** 2, right @ columns[:wanted].T


def matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, dimensions)


def sum_over(vectors: DataFrame, dimensions: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``part`` over all blocks of vectors; only one row per number reaches the driver."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(matrix(batch.column(0), dimensions))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    sums = vectors.mapInArrow(add, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sorted(sums.collect())])


def in_steps(embeddings: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``x``: each usable vector in whole steps of 1/256, rounded down."""
    vector = F.col(vector_column)
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = embeddings.where(vector.isNotNull() & (F.size(vector) > 0) & finite)
    x = F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT))
    return usable.select(F.col(id_column).alias("id"), x.alias("x"))


def whiten(
    embeddings: DataFrame, components: int = COMPONENTS, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Each vector's place along the leading components, scaled to variance 1.

    Vectors are taken in whole steps of 1/256.  Mean and covariance are those
    of the distinct vectors, each counted once.  One row per vector and
    component, numbered from 1: the id column, ``component``, ``n`` (distinct
    vectors), ``deviation`` (the sum of squares of n times the distance from
    the mean, exact; null if it exceeds 64 bits), ``whitened``, ``explained``
    (the component's share of the variance) and ``identity_error`` (how far the
    covariance of the whitened vectors is from the identity).

    Vectors that are null or empty, or hold null or non-finite entries, are left
    out, and so are those whose length isn't the most frequent one.  Components
    without any variance are left out, so fewer than two distinct vectors give
    an empty result.  Repeated rows come back one by one; other columns are ignored.
    """
    id_type = embeddings.schema[id_column].dataType.simpleString()
    schema = (
        f"`{id_column}` {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    rows = in_steps(embeddings, id_column, vector_column)
    lengths = rows.groupBy(F.size("x").alias("length")).count()
    dimensions = lengths.agg(F.max_by("length", F.struct("count", "length"))).first()[0]
    if dimensions is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("x") == dimensions)
    distinct = stored(rows.select("x").distinct(), "whitening")

    # Sums of the high and low halves are exact, and too small to overflow.
    halves = sum_over(
        distinct, dimensions, lambda x: np.concatenate([[len(x)], (x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0)]), "long"
    )
    n, high, low = int(halves[0]), halves[1 : dimensions + 1], halves[dimensions + 1 :]
    sums = [(int(a) << 32) + int(b) for a, b in zip(high, low, strict=True)]
    mean = np.array([s / n for s in sums])

    def products(z: np.ndarray, earlier: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            u = centred @ z
            return np.concatenate([centred.T @ u, (centred @ earlier).T @ u, [u @ u]])

        total = sum_over(distinct, dimensions, part)
        return total[:dimensions], total[dimensions:-1], float(total[-1])

    energy = float(sum_over(distinct, dimensions, lambda x: np.array([((x - mean) ** 2).sum()]))[0])
    if not energy:
        return embeddings.sparkSession.createDataFrame([], schema)
    squares, vectors = leading_components(products, dimensions, energy, min(components, dimensions))
    real = squares > energy * 1e-13
    scaled = vectors[:, real] / np.sqrt(squares[real] / n)
    explained, width = squares[real] / energy, int(real.sum())

    def spread(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ scaled
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    total = sum_over(distinct, dimensions, spread) / n
    covariance = total[width:].reshape(width, width) - np.outer(total[:width], total[:width])
    identity_error = float(np.abs(covariance - np.eye(width)).max())
    wrapped = np.array([s % (1 << 64) for s in sums], np.uint64).view(np.int64)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1), dimensions)
            centred = x - mean
            # Whole numbers wrap around, so a result below 2**63 is exact whatever came before it.
            deviation = ((n * x - wrapped) ** 2).sum(axis=1)
            too_large = (centred**2).sum(axis=1) * float(n) ** 2 >= 2.0**63
            again = np.repeat(np.arange(len(x)), width)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(again)), pa.array(np.tile(np.arange(1, width + 1, dtype="int32"), len(x))),
                    pa.array(np.full(len(again), n)), pa.array(deviation[again], mask=too_large[again]),
                    pa.array((centred @ scaled).ravel()), pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(len(again), identity_error)),
                ],
                [id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(project, schema)
