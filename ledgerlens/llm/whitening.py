"""Whitening of embeddings: projection on the leading components, each scaled to variance one.

Entries are first put on a grid of whole numbers. Sums and products of those
are exact, so counts, means and covariances do not depend on how the rows are
dealt. Spark adds them up over all vectors; only one matrix of dimension by
dimension reaches the driver, which finds the components and sends them out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.eigen import leading_eigenpairs

#: Grid steps in one unit of an entry, and what is added to every entry.
STEPS, SHIFT = 64, 1_000_000
#: Entries beyond this have no place on the grid, which ends with 64-bit numbers.
_REACH = 1e17

RESULT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def _usable(vector: Column) -> Column:
    """Whether all entries are there and have a place on the grid."""
    return F.forall(vector, lambda c: F.coalesce(F.abs(c) < _REACH, F.lit(False)))


def _on_grid(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The usable rows of each batch with their vectors as a matrix of whole numbers."""
    for batch in batches:
        entries = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
        usable = (np.abs(entries) < _REACH).all(axis=1)  # false for NaN, which missing entries become
        if usable.any():
            yield batch.filter(pa.array(usable)), np.floor(entries[usable] * STEPS).astype(np.int64) + SHIFT


def _sums(size: int) -> Callable:
    """Sums over a partition of each entry."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=object)
        for _, x in _on_grid(batches, size):
            # Halves of 32 bits, whose sums cannot overflow.
            total += (x >> 32).sum(axis=0).astype(object) * 2**32 + (x & 0xFFFFFFFF).sum(axis=0).astype(object)
        sums = pa.array([Decimal(s) for s in total], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), sums], ["i", "sum"])

    return add_up


def _exact_products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` in whole numbers of any size."""
    largest = float(np.abs(x).max())
    if largest**2 * len(x) < 2**53:  # every sum is exact in doubles too
        x = x.astype(float)
        return (x.T @ x).astype(np.int64).astype(object)
    x = x.astype(object)
    return x.T @ x


def _products(size: int, centre: np.ndarray) -> Callable:
    """Sums over a partition of the products of centred entries ``i >= j``."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in _on_grid(batches, size):
            part = _exact_products(x - centre)
            total = part if total is None else total + part
        if total is not None:
            i, j = np.tril_indices(size)
            products = pa.array([Decimal(p) for p in total[i, j]], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), products], ["i", "j", "product"])

    return add_up


def _deviations(x: np.ndarray, n: int, rest: np.ndarray) -> pa.Array:
    """Per row the sum of ``(n * x - rest)^2``, exact; null beyond 64 bits."""
    largest = n * float(np.abs(x).max()) + float(np.abs(rest.astype(float)).max())
    if largest**2 * x.shape[1] < 2**62:
        return pa.array(((n * x - rest.astype(np.int64)) ** 2).sum(axis=1), pa.int64())
    exact = ((n * x.astype(object) - rest) ** 2).sum(axis=1)
    return pa.array([d if d < 2**63 else None for d in exact], pa.int64())


def _projected(size: int, centre: np.ndarray, n: int, rest: np.ndarray, projection: np.ndarray) -> Callable:
    """Each row's key with its deviation and its whitened entries."""
    offset = (rest / n).astype(float)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in _on_grid(batches, size):
            x = x - centre
            scores = (x - offset) @ projection.T
            starts = pa.array(np.arange(len(x) + 1) * len(projection), pa.int32())
            columns = [batch.column("key"), _deviations(x, n, rest), pa.ListArray.from_arrays(starts, pa.array(scores.ravel()))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "deviation", "scores"])

    return project


def _score_sums(count: int) -> Callable:
    """Sums over a partition of the scores' products; the scores are centred already."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, count))
        for batch in batches:
            scores = batch.column("scores").flatten().to_numpy(zero_copy_only=False).reshape(-1, count)
            total += scores.T @ scores
        i, j = np.tril_indices(count)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])], ["i", "j", "product"])

    return add_up


def whiten(vectors: DataFrame, key: str, vector: str, components: int = 32) -> DataFrame:
    """``(key, component, n, deviation, whitened, explained, identity_error)`` per vector and component.

    All usable vectors are fitted and returned, repeated ones as often as they
    occur. Vectors that are null, or hold null, infinite or NaN entries, are
    left out; where lengths differ, the most frequent length counts (of equally
    frequent ones the greater). Components without any variance cannot be
    scaled and are left out, so equal vectors, a single one or an empty table
    give no rows. ``deviation`` is null where it exceeds 64 bits. Other columns
    are ignored. The driver holds a few matrices of the vectors' length squared.
    """
    spark = vectors.sparkSession
    key_type = vectors.schema[key].dataType.simpleString()
    rows = vectors.select(F.col(f"`{key}`").alias("key"), F.col(f"`{vector}`").cast("array<double>").alias("vector")).filter("size(vector) > 0")
    sizes = rows.filter(_usable(F.col("vector"))).groupBy(F.size("vector").alias("size")).count()
    common = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return spark.createDataFrame([], f"`{key}` {key_type}, {RESULT}")
    size, n = common
    rows = rows.filter(F.size("vector") == size)
    entries = rows.select("vector")

    # One row for each dimension.
    sums = entries.mapInArrow(_sums(size), "i int, sum decimal(38,0)").groupBy("i").agg(F.sum("sum").alias("sum"))
    sums = np.array([int(r["sum"]) for r in sums.orderBy("i").collect()], dtype=object)
    centre = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)  # the mean, rounded
    rest = sums - n * centre.astype(object)
    products = entries.mapInArrow(_products(size, centre), "i int, j int, product decimal(38,0)")
    # One row for each pair of dimensions.
    exact = np.zeros((size, size), dtype=object)
    for i, j, product in products.groupBy("i", "j").agg(F.sum("product")).collect():
        exact[i, j] = exact[j, i] = n * int(product) - rest[i] * rest[j]
    covariance = np.array([[v / n**2 for v in row] for row in exact], float)

    values, directions = leading_eigenpairs(covariance, min(components, size))
    found = int((values > size * np.finfo(float).eps * np.trace(covariance)).sum())
    if not found:
        return spark.createDataFrame([], f"`{key}` {key_type}, {RESULT}")
    projection = directions[:found] / np.sqrt(values[:found])[:, None]
    explained = values[:found] / np.trace(covariance)

    projected = rows.mapInArrow(
        _projected(size, centre, n, rest, projection), f"key {key_type}, deviation long, scores array<double>"
    )
    of_scores = projected.select("scores").mapInArrow(_score_sums(found), "i int, j int, product double")
    off = F.abs(F.col("product") / n - (F.col("i") == F.col("j")).cast("int"))
    error = of_scores.groupBy("i", "j").agg(F.sum("product").alias("product")).agg(F.max(off)).first()[0]
    return projected.select("key", "deviation", F.posexplode("scores").alias("place", "whitened")).select(
        F.col("key").alias(key),
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(F.lit([float(e) for e in explained]), F.col("place") + 1).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )
