"""Whitening of vectors by Golub-Kahan-Lanczos bidiagonalisation.

Let X be the matrix of all vectors, less their mean.  Starting from a random
direction v, each step multiplies X by v, makes the result u orthogonal to all
earlier ones, multiplies the transpose of X by u, and makes that orthogonal to
all earlier v.  In these two bases X is a small bidiagonal matrix, whose
singular values and vectors give the components and their deviations.

X stays where it is, in packed blocks.  Both products of a step are made in one
pass over them, and only their sums, as long as a vector, reach the driver.  The
long u are never stored either: each is X times a short vector that is.

There are as many steps as dimensions.  Fewer would do where few components
stand out, but only all of them tell equal or nearly equal deviations apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenscope.session import cut_lineage

#: A direction with less than this share of the greatest deviation holds rounding errors only.
LEAST_DEVIATION = 1e-10


@dataclass(frozen=True)
class Whitener:
    """``components`` are unit vectors by falling ``deviations``, ``explained`` their shares of the
    total variance; ``sums`` are the sums of all ``number`` vectors fitted, by dimension."""

    number: int
    sums: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor empty and holds finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; missing entries are 0."""
    lengths = np.diff(column.offsets.to_numpy())
    found = np.zeros((len(column), width))
    found[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return found


def _total(blocks: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum, over all blocks of rows, of the array that ``part`` makes of each."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = part(np.zeros((0, width)))
        for batch in batches:
            for block in batch.column(0):
                total = total + part(np.frombuffer(block.as_buffer()).reshape(-1, width))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    shape = part(np.zeros((0, width))).shape
    found = np.zeros(int(np.prod(shape)))
    for row in blocks.mapInArrow(add, "place long, value double").groupBy("place").agg(F.sum("value")).collect():
        found[row[0]] = row[1]
    return found.reshape(shape)


def _orthogonal(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    for _ in range(2):
        vector = vector - basis @ (basis.T @ vector)
    return vector


def bidiagonalise(product: Callable[[np.ndarray], np.ndarray], width: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The bidiagonal matrix and the orthonormal directions (as columns) it refers to.

    ``product`` gives, for a direction q, the vector X'Xq followed by the squared length of Xq.
    """
    random = np.random.default_rng(seed)
    small = np.zeros((width, width))
    # Columns: directions v; what X is multiplied by to give each u; and X'u.
    right, left, back = (np.zeros((width, width)) for _ in range(3))
    following = random.standard_normal(width)
    scale = 0.0
    for step in range(width):
        right[:, step] = v = following / np.linalg.norm(following)
        # X'u tells how much of each earlier u is in Xv.
        q = v - left[:, :step] @ (back[:, :step].T @ v)
        found = product(q)
        length = np.sqrt(found[-1])
        scale = max(scale, length)
        following = np.zeros(width)
        if length > LEAST_DEVIATION * scale:
            small[step, step] = length
            left[:, step], back[:, step] = q / length, found[:-1] / length
            following = _orthogonal(back[:, step], right[:, : step + 1])
        rest = np.linalg.norm(following)
        if step + 1 < width:
            if rest > LEAST_DEVIATION * scale:
                small[step, step + 1] = rest
            else:
                # These directions are complete in themselves: go on with any other.
                following = _orthogonal(random.standard_normal(width), right[:, : step + 1])
    return small, right


def fit(vectors: DataFrame, most: int, vector_column: str = "embedding") -> Whitener:
    """Learn up to ``most`` components from all usable vectors.

    Vectors that are null, empty, or hold a null or a non-finite entry take no
    part; a shorter vector counts as if zeros followed.  Repeated rows count each
    time.  Directions in which the vectors do not differ give no component, so
    there are none at all for an empty table or equal vectors.
    """
    numbers = vectors.select(vectors[vector_column].cast("array<double>").alias("vector")).where(usable(F.col("vector")))
    number, width = numbers.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not number:
        return Whitener(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), np.zeros(0))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([_matrix(batch.column(0), width).tobytes()], pa.binary())], ["block"])

    blocks = cut_lineage(numbers.mapInArrow(pack, "block binary"))
    sums = _total(blocks, width, lambda rows: rows.sum(axis=0))
    mean = sums / number

    def product(q: np.ndarray) -> np.ndarray:
        def part(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean
            u = centred @ q
            return np.append(u @ centred, u @ u)

        return _total(blocks, width, part)

    small, directions = bidiagonalise(product, width)
    _, lengths, turned = np.linalg.svd(small)
    found = min(most, int((lengths > max(LEAST_DEVIATION * lengths[0], 0)).sum()))
    variances = lengths**2 / number
    explained = variances[:found] / variances.sum() if found else np.zeros(0)
    return Whitener(number, sums, (directions @ turned[:found].T).T, np.sqrt(variances[:found]), explained)


def whiten(vectors: DataFrame, model: Whitener, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Each usable vector, less the mean, along every component in units of its deviation.

    Returns the id column and ``whitened``, an array with one entry for each
    component.  Null ids and repeated rows are kept; unusable vectors (see
    ``fit``) are left out; entries beyond the fitted dimensions are ignored.
    Other input columns are ignored, whatever their names.
    """
    rows = vectors.select(vectors[id_column].alias(id_column), vectors[vector_column].cast("array<double>").alias("_vector"))
    width = len(model.sums)
    mean = model.sums / max(model.number, 1)
    scaled = model.components / model.deviations[:, None] if len(model.deviations) else np.zeros((0, width))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1)
            found = (_matrix(values, width) - mean) @ scaled.T
            ends = pa.array(np.arange(len(found) + 1) * len(scaled), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, pa.array(found.ravel()))], [id_column, "whitened"])

    cut = F.slice("_vector", 1, max(width, 1)).alias("_vector")
    usable_rows = rows.where(usable(F.col("_vector"))).select(id_column, cut)
    return usable_rows.mapInArrow(project, f"`{id_column}` {rows.dtypes[0][1]}, whitened array<double>")


def covariance_error(whitened: DataFrame, model: Whitener) -> float:
    """Largest absolute entry of the whitened vectors' covariance, less the identity; 0 without components."""
    width = len(model.deviations)
    if not width:
        return 0.0

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([_matrix(batch.column(0), width).tobytes()], pa.binary())], ["block"])

    blocks = whitened.select("whitened").mapInArrow(pack, "block binary")
    found = _total(blocks, width, lambda rows: np.vstack([rows.T @ rows, rows.sum(axis=0)])) / model.number
    return float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(width)).max())
