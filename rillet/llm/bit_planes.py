"""K-means over vectors of 64 components, with exact integer distances from packed bit planes.

Each component becomes an integer. Bit plane i packs bit i of all 64 components into one
unsigned 64-bit number, so a vector is a handful of such numbers. The dot product of two
vectors is the sum, over all pairs of their planes, of the two planes' weights times the number
of bits that both have set. Squared distances follow from three dot products. No rounding
occurs, so the result doesn't depend on the order in which vectors are read.

Spark keeps the planes once, as a small table, and every round of k-means reads that. What leaves a
task is one sum for each centroid, and what reaches the driver is the new centroids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.words import kept

COMPONENTS = 64
# Integers up to this size keep all squared distances within 63 bits.
LARGEST = 1 << 27


def plane_weights(planes: int) -> np.ndarray:
    """What a set bit of each plane stands for: powers of two, the last negative (two's complement)."""
    weights = 1 << np.arange(planes, dtype=np.int64)
    weights[-1] *= -1
    return weights


def to_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Pack integer vectors (rows of 64) into their bit planes (rows of ``planes``)."""
    out = np.empty((len(values), planes), np.uint64)
    for i in range(planes):
        out[:, i] = np.packbits((values >> i & 1).astype(np.uint8), axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def dot_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot product of each row of planes ``a`` with that of ``b``, or with the single row ``b``."""
    weights = plane_weights(a.shape[1])
    total = np.zeros(len(a), np.int64)
    for i, wide in enumerate(weights):
        part = np.zeros(len(a), np.int64)
        for j, weight in enumerate(weights):
            part += weight * np.bitwise_count(a[:, i] & b[..., j])
        total += wide * part
    return total


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector, the smaller if equally near, and the squared distance."""
    vectors = np.asfortranarray(vectors)
    best = np.zeros(len(vectors), np.int32)
    least = np.full(len(vectors), np.iinfo(np.int64).max)
    own = dot_products(vectors, vectors)
    for number, centroid in enumerate(centroids):
        distance = own + dot_products(centroid[None], centroid[None]) - 2 * dot_products(vectors, centroid)
        best[distance < least] = number
        np.minimum(least, distance, out=least)
    return best, least


def component_sums(vectors: np.ndarray) -> np.ndarray:
    """Sum of each component over all rows, from how often each bit is set."""
    bits = np.unpackbits(np.ascontiguousarray(vectors).astype("<u8").view(np.uint8).reshape(len(vectors), -1), axis=1, bitorder="little")
    return plane_weights(vectors.shape[1]) @ bits.sum(axis=0, dtype=np.int64).reshape(-1, COMPONENTS)


def _read_planes(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("planes").to_pylist()), "<u8").reshape(batch.num_rows, -1)


def _packed(vectors: DataFrame, planes: int, scale: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, COMPONENTS)
            rows = to_planes(np.floor(values * scale).astype(np.int64), planes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array([r.tobytes() for r in rows.astype("<u8")], pa.binary())], names=["vec_id", "planes"])

    return vectors.mapInArrow(run, "vec_id bigint, planes binary")


def _moved(packed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: the exact mean of each one's vectors, rounded down. One without vectors stays."""
    def run(batches):
        sums = np.zeros((len(centroids), COMPONENTS), np.int64)
        sizes = np.zeros(len(centroids), np.int64)
        for batch in batches:
            rows = _read_planes(batch)
            cluster, _ = nearest(rows, to_planes(centroids, rows.shape[1]))
            for number in np.unique(cluster):
                members = rows[cluster == number]
                sums[number] += component_sums(members)
                sizes[number] += len(members)
        used = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(sizes[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))],
                                         names=["cluster", "size", "sums"])

    parts = packed.select("planes").mapInArrow(run, "cluster int, size bigint, sums array<bigint>")
    # Decimals, as a sum over all vectors may outgrow a bigint.
    exact = lambda c: F.sum(F.col(c).cast("decimal(38,0)")).alias(c)
    each = parts.select("cluster", "size", F.posexplode("sums").alias("place", "sum"))
    moved = centroids.copy()
    for r in each.groupBy("cluster", "place").agg(exact("size"), exact("sum")).collect():  # 64 rows for each centroid
        moved[r["cluster"], r["place"]] = int(r["sum"]) // int(r["size"])
    return moved


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Assign every vector to one of ``k`` centroids.

    A component x counts as the integer floor(scale * x). The first centroids are the ``k`` vectors
    whose SHA-256 of ``seed:id`` is smallest, in that order. In each of ``rounds`` rounds every vector goes to the
    nearest centroid, and every centroid moves to the mean of its vectors, rounded down.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia (distances summed over the cluster
    and over all vectors) and centroid (its 64 integers).

    Vectors that are null, have another length or hold a null, NaN or infinite component are left out. Repeated
    rows are assigned once each, and a null id stays null. With fewer than ``k`` vectors, each is a centroid.
    An empty table gives no rows. Integers beyond 2^27 raise an error, as their distances don't fit a bigint.
    """
    spark = vectors.sparkSession
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), vector.alias("vector")).where(
        F.coalesce((F.size(vector) == COMPONENTS) & finite, F.lit(False)))
    widest = usable.agg(F.max(F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector"))))).first()[0] or 0.0
    largest = int(widest * scale) + 1
    if largest > LARGEST:
        raise ValueError(f"components reach {widest}, too large for exact distances at scale {scale}")
    packed = spark.read.parquet(kept(_packed(usable, largest.bit_length() + 1, scale), "bit-planes"))

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = packed.orderBy(order, "planes").limit(k).collect()
    rows = np.frombuffer(b"".join(bytes(r["planes"]) for r in first), "<u8").reshape(len(first), largest.bit_length() + 1)
    centroids = np.array([component_sums(r[None]) for r in rows], np.int64).reshape(-1, COMPONENTS)
    for _ in range(rounds if first else 0):
        centroids = _moved(packed, centroids)

    def assign(batches):
        for batch in batches:
            vectors = _read_planes(batch)
            cluster, distance = nearest(vectors, to_planes(centroids, vectors.shape[1]))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    assigned = spark.read.parquet(kept(packed.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint"), "assigned-vectors"))
    final = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)], "cluster int, centroid array<bigint>")
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = sums.agg(F.sum("cluster_inertia").alias("inertia"))
    # One row for each centroid.
    about = F.broadcast(sums.join(final, "cluster").crossJoin(total))
    return assigned.join(about, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
