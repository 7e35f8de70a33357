"""Clustering vectors around centroids, in whole numbers and with lookup tables.

Components are scaled and floored to integers, so every result is exact and
doesn't depend on how the vectors are spread over tasks.  Vectors are stored in
blocks: the integers that occur in each dimension, and for every vector the
positions of its own.  A round then squares the difference between each
occurring integer and each centroid once, and a distance is the sum of one
table entry per dimension.

Only sums and counts per cluster and dimension leave the tasks, and they are
added up by Spark, so the driver gets a few hundred numbers a round.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.corpus import stored

CENTROIDS = 8
ROUNDS = 10
DIMENSIONS = 64
SCALE = 1024
SEED = 3
#: Vectors in a block; positions have 16 bits.
BLOCK = 8192
#: Below this, sums of squared differences fit 64 bits; beyond it Python's integers take over.
SMALL = 1 << 27
LARGEST = (1 << 63) - 1


class Clusters(NamedTuple):
    """``members``: vec_id, cluster, distance.  ``centroids``: cluster, centroid, cluster_inertia, inertia."""

    members: DataFrame
    centroids: DataFrame


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """vec_id and the integers floor(scale * x) of vectors with ``dimensions`` finite components.

    All others are left out.  Integers beyond 64 bits are held at the nearest one.
    """
    v = F.col("embedding")
    finite = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    integers = F.transform(v, lambda x: F.floor(x.cast("double") * scale))
    return vectors.where((F.size(v) == dimensions) & finite).select(F.col("vec_id").cast("long").alias("vec_id"), integers.alias("v"))


def in_blocks(whole: DataFrame, dimensions: int) -> DataFrame:
    """Blocks of vectors: vec_ids, occurring integers by dimension, and each vector's positions among them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), BLOCK):
                part = batch.slice(a, BLOCK)
                found = [np.unique(x, return_inverse=True) for x in part["v"].flatten().to_numpy().reshape(-1, dimensions).T]
                yield pa.RecordBatch.from_pydict(
                    {
                        "vec_ids": [part["vec_id"].to_pylist()],
                        "widths": [[len(values) for values, _ in found]],
                        "values": [np.concatenate([values for values, _ in found])],
                        "positions": [np.concatenate([at for _, at in found]).astype("<u2").tobytes()],
                    },
                    schema=schema,
                )

    longs = pa.list_(pa.int64())
    schema = pa.schema({"vec_ids": longs, "widths": longs, "values": longs, "positions": pa.binary()})
    return whole.mapInArrow(run, "vec_ids array<long>, widths array<long>, values array<long>, positions binary")


def squared_distances(values: list[np.ndarray], positions: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Of every vector (rows) to every centroid (columns)."""
    small = all(-SMALL < x.min() and x.max() < SMALL for x in (*values, centroids))
    kind = np.int64 if small else object
    total = np.zeros((positions.shape[1], len(centroids)), kind)
    for occurring, at, centre in zip(values, positions, centroids.T):
        table = (occurring.astype(kind)[:, None] - centre.astype(kind)) ** 2
        total += table[at]
    return total


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[pa.Array, list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]]:
    """For each block: vec_ids, occurring integers, positions, nearest centroid and distance to it."""
    for i in range(len(batch)):
        widths = np.array(batch["widths"][i].as_py())
        values = np.split(batch["values"][i].values.to_numpy(), np.cumsum(widths)[:-1])
        positions = np.frombuffer(batch["positions"][i].as_py(), "<u2").reshape(len(widths), -1)
        distances = squared_distances(values, positions, centroids)
        cluster = distances.argmin(axis=1)  # the first of equally near ones
        yield batch["vec_ids"][i].values, values, positions, cluster, distances[np.arange(len(cluster)), cluster]


def tally(blocks: DataFrame, centroids: np.ndarray) -> tuple[dict[int, int], dict[tuple[int, int], int]]:
    """Vectors per cluster, and the sum of each component; component -1 is the distance."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = [0] * len(centroids)
        total = np.zeros((len(centroids), centroids.shape[1] + 1), object)
        for batch in batches:
            for _, values, positions, cluster, distance in _assigned(batch, centroids):
                for c in np.unique(cluster).tolist():
                    mine = cluster == c
                    n[c] += int(mine.sum())
                    total[c, -1] += sum(distance[mine].tolist())
                    for d, (occurring, at) in enumerate(zip(values, positions)):
                        times = np.bincount(at[mine], minlength=len(occurring))
                        small = -SMALL < occurring[0] and occurring[-1] < SMALL
                        total[c, d] += int(times @ occurring) if small else sum(map(int.__mul__, times.tolist(), occurring.tolist()))
        rows = [(c, d, n[c], total[c, d]) for c in range(len(n)) if n[c] for d in range(-1, centroids.shape[1])]
        columns = [list(x) for x in zip(*rows)] or [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, schema.types)], schema=schema)

    schema = pa.schema({"cluster": pa.int32(), "component": pa.int32(), "n": pa.int64(), "total": pa.decimal128(38, 0)})
    parts = blocks.mapInArrow(run, "cluster int, component int, n long, total decimal(38,0)")
    rows = parts.groupBy("cluster", "component").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect()
    return {r.cluster: r.n for r in rows}, {(r.cluster, r.component): int(r.total) for r in rows}


def cluster_vectors(
    vectors: DataFrame,
    n_centroids: int = CENTROIDS,
    rounds: int = ROUNDS,
    dimensions: int = DIMENSIONS,
    scale: int = SCALE,
    seed: int = SEED,
) -> Clusters:
    """Assign every whole vector to the nearest of ``n_centroids`` centroids.

    The first centroids are the vectors with the smallest SHA-256 of
    ``<seed>:<vec_id>``; each round moves every centroid to the floored mean of its
    vectors, and one without vectors stays.  Equally near centroids: the smaller number.

    Vectors that are null, have another number of components, or hold a null or
    infinite one or NaN are left out.  Repeated rows count each on its own; a vector
    without vec_id is clustered but becomes a first centroid only when others run
    out.  With fewer vectors there are fewer centroids, and with none no rows.
    Distances and inertias beyond 64 bits are held at the largest.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, dimensions, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(order.asc_nulls_last(), "v").limit(n_centroids).collect()
    blocks = stored(in_blocks(whole, dimensions), "vector-blocks")
    centroids = np.array([r.v for r in first], np.int64).reshape(-1, dimensions)
    totals: dict[tuple[int, int], int] = {}
    if len(centroids):
        for _ in range(rounds):
            n, totals = tally(blocks, centroids)
            centroids = np.array(
                [[totals[c, d] // n[c] for d in range(dimensions)] if c in n else old for c, old in enumerate(centroids.tolist())], np.int64
            )
        totals = tally(blocks, centroids)[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for vec_ids, _, _, cluster, distance in _assigned(batch, centroids):
                held = np.minimum(distance, LARGEST).astype(np.int64)
                yield pa.RecordBatch.from_arrays([vec_ids, pa.array(cluster, pa.int32()), pa.array(held)], ["vec_id", "cluster", "distance"])

    inertia = [totals.get((c, -1), 0) for c in range(len(centroids))]
    rows = [(c, v, min(LARGEST, inertia[c]), min(LARGEST, sum(inertia))) for c, v in enumerate(centroids.tolist())]
    return Clusters(
        blocks.mapInArrow(run, "vec_id long, cluster int, distance long"),
        spark.createDataFrame(rows, "cluster int, centroid array<long>, cluster_inertia long, inertia long"),
    )
