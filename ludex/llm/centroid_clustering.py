"""K-means over whole-number vectors of 64 components, with dot products from bit planes.

Component values are written in two's complement.  Bit ``i`` of all 64
components of a vector fills one 64-bit word, its plane ``i``.  The dot product
of two vectors is then the sum over all pairs of planes of the popcount of their
AND, weighted by the planes' place values, which is exact and needs no floating
point.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from ludex.llm.components import cut_lineage

COMPONENTS = 64
#: Squared distances of vectors within this magnitude fit 64-bit integers.
LARGEST = 1 << 27


def pack_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Bit planes (rows, ``planes``) of integers (rows, 64); the last plane holds the signs."""
    bits = np.empty((planes, *values.shape), dtype=np.uint8)
    for k in range(planes):
        bits[k] = (values >> k) & 1
    return np.packbits(bits, axis=2, bitorder="little").view("<u8")[:, :, 0].T


def unpack_planes(planes: np.ndarray) -> np.ndarray:
    """The integers (rows, 64) whose bit planes are given."""
    raw = np.ascontiguousarray(planes.T.astype("<u8"))[:, :, None].view(np.uint8)
    bits = np.unpackbits(raw, axis=2, bitorder="little")
    return np.tensordot(place_values(planes.shape[1]), bits.astype(np.int64), axes=1)


def place_values(planes: int) -> np.ndarray:
    values = np.int64(1) << np.arange(planes, dtype=np.int64)
    values[-1] *= -1
    return values


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact dot products (rows, centroids) of two sets of bit planes."""
    total = np.zeros((len(left), len(right)), dtype=np.int64)
    for i, outer in enumerate(place_values(left.shape[1])):
        part = np.zeros_like(total)
        for j, inner in enumerate(place_values(right.shape[1])):
            part += np.bitwise_count(left[:, i, None] & right[None, :, j]) * inner
        total += part * outer
    return total


def nearest_centroids(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smaller one of a tie) and the squared distance to it."""
    own = unpack_planes(planes)
    distance = (centroids * centroids).sum(axis=1) - 2 * dot_products(planes, pack_planes(centroids, planes.shape[1]))
    cluster = distance.argmin(axis=1)
    return cluster, distance[np.arange(len(cluster)), cluster] + (own * own).sum(axis=1)


def _planes_of(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column(1)
    return column.flatten().to_numpy(zero_copy_only=False).view(np.uint64).reshape(len(column), -1)


@dataclass
class Clustering:
    """Assignments (``vec_id``, ``cluster``, ``distance``) and the centroids that they refer to."""

    assigned: DataFrame
    centroids: list[list[int]]


def cluster_vectors(
    vectors: DataFrame, clusters: int = 40, rounds: int = 5, scale: int = 256, seed: str = "2:"
) -> Clustering:
    """Cluster the 64-component vectors of ``embedding`` after turning each x into floor(scale * x).

    The first centroids are the vectors with the smallest SHA-256 of ``seed``
    followed by ``vec_id``.  Each round assigns every vector to its nearest
    centroid and moves each centroid that has vectors to their mean, rounded
    down; then vectors are assigned once more.  Ties go to the smaller number.

    Vectors that are null, of another length, or hold a null or a value that is
    not finite take no part.  Repeated rows count each; rows without ``vec_id``
    become first centroids only if there are too few others.  With fewer
    vectors than ``clusters`` there are as many centroids as vectors.  Scaled
    values beyond 2**27 would overflow the distances and raise an error.  Other
    columns are ignored.
    """
    x = F.col("embedding")
    usable = (F.size(x) == COMPONENTS) & F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    chosen = vectors.where(usable).select("vec_id", x.cast("array<double>").alias("embedding"))
    reach = chosen.agg(F.max(F.array_max(F.transform("embedding", F.abs)))).first()[0]
    if reach is not None and reach * scale >= LARGEST:
        raise ValueError(f"a component of {reach} is too large for exact distances at scale {scale}")
    planes = int((reach or 0) * scale + 1).bit_length() + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column(1).flatten().to_numpy(zero_copy_only=False)
            values = np.floor(flat.reshape(-1, COMPONENTS) * scale).astype(np.int64)
            packed = np.ascontiguousarray(pack_planes(values, planes)).view(np.int64)
            offsets = np.arange(len(values) + 1, dtype=np.int32) * planes
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(packed.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["vec_id", "planes"])

    schema = StructType([chosen.schema["vec_id"]]).add("planes", ArrayType(LongType()))
    packed = cut_lineage(chosen.mapInArrow(pack, schema))
    order = F.sha2(F.concat(F.lit(seed), F.col("vec_id").cast("string")), 256)
    first = packed.orderBy(order.asc_nulls_last(), "planes").limit(clusters).collect()
    if not first:
        return Clustering(packed.selectExpr("vec_id", "0 as cluster", "0L as distance"), [])
    centroids = unpack_planes(np.array([r["planes"] for r in first], dtype=np.int64).view(np.uint64))
    for _ in range(rounds):
        centroids = _moved(packed, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest_centroids(_planes_of(batch), centroids)
            columns = [batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])

    schema = StructType([chosen.schema["vec_id"]]).add("cluster", "integer").add("distance", "long")
    return Clustering(packed.mapInArrow(assign, schema), centroids.tolist())


def _moved(packed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round; every task adds up its own vectors first."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column counts the vectors.
        sums = np.zeros((len(centroids), COMPONENTS + 1), dtype=np.int64)
        for batch in batches:
            planes = _planes_of(batch)
            cluster, _ = nearest_centroids(planes, centroids)
            np.add.at(sums, cluster, np.pad(unpack_planes(planes), ((0, 0), (0, 1)), constant_values=1))
        cluster, place = np.indices(sums.shape, dtype=np.int32)
        columns = [pa.array(cluster.ravel()), pa.array(place.ravel()), pa.array(sums.ravel())]
        yield pa.RecordBatch.from_arrays(columns, names=["cluster", "place", "total"])

    parts = packed.mapInArrow(add_up, "cluster int, place int, total long")
    sums = np.zeros((len(centroids), COMPONENTS + 1), dtype=np.int64)
    for row in parts.groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect():
        sums[row["cluster"], row["place"]] = row["total"]
    count = sums[:, -1:]
    return np.where(count > 0, sums[:, :-1] // np.maximum(count, 1), centroids)
