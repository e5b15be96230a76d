"""Clusters of vectors around centroids, with heaps of the vectors that may have to move.

A vector stays with its centroid as long as that is nearer than any other. How much nearer, its gap, shrinks at most by
the drift of the centroids. So each cluster keeps a heap of its vectors by gap, and a running total of drift since the start,
which offsets the gaps instead of changing them. In every round only vectors whose gap is used up are popped from the top and
compared with all centroids; the others are not looked at.

Vectors are packed into blocks, and each block has its own heaps, so Spark deals blocks to tasks. A round writes the blocks
again and sends only the sums of their clusters to the driver. Vectors and centroids are whole numbers, so all results
are exact and the same however the blocks are dealt.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import discard, read_table, stored

BLOCK_ROWS = 4096
MOST = 1 << 27  # of a component; squared distances then fit 64 bits for up to 64 components
HEAP = np.dtype([("key", "<f8"), ("row", "<i4")])
BLOCKS = "n bigint, ids binary, vectors binary, clusters binary, heaps array<binary>, totals array<bigint>"
MARGIN = 1e-9  # covers the rounding of square roots and sums


def whole_vectors(embeddings: DataFrame, id_col: str, vector_col: str, size: int, scale: int) -> DataFrame:
    """``(id, vector)`` with every component ``x`` as ``floor(scale * x)``. Vectors of another size, or with a component that is
    NULL or not finite, are left out."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(1)
            batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(vectors), size), False))
            flat = batch.column(1).flatten()
            values = flat.cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)  # NULL becomes NaN
            finite = np.isfinite(values).all(axis=1)
            values = np.floor(scale * values[finite])
            if np.abs(values).max(initial=0) > MOST:
                raise ValueError(f"a vector has a component beyond {MOST / scale}")
            ends = np.arange(0, values.size + 1, size, dtype=np.int32)
            vectors = pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.int32).reshape(-1)))
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(finite)), vectors], ["id", "vector"])

    return embeddings.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col)).mapInArrow(convert, "id bigint, vector array<int>")


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """One row a vector, one column a centroid."""
    out = np.empty((len(vectors), len(centroids)), np.int64)
    for c, centroid in enumerate(centroids):
        away = vectors - centroid
        out[:, c] = np.einsum("ij,ij->i", away, away)
    return out


def packed(vectors: DataFrame, size: int, n_clusters: int) -> DataFrame:
    """Blocks of vectors without a cluster. All stand in the first heap with their gap used up."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                n = part.num_rows
                ids = np.array([(i is not None, i or 0) for i in part.column(0).to_pylist()], np.int64)
                values = part.column(1).flatten().to_numpy()
                narrow = np.int16 if np.abs(values).max(initial=0) < 1 << 15 else np.int32
                heap = np.zeros(n, HEAP)
                heap["key"], heap["row"] = -np.inf, np.arange(n)
                row = [n, ids.tobytes(), values.astype(narrow).tobytes(), np.full(n, -1, np.int16).tobytes()]
                row += [[heap.tobytes()] + [b""] * (n_clusters - 1), [0] * (n_clusters * (size + 1))]
                yield block_row(row)

    return vectors.mapInArrow(pack, BLOCKS)


def block_row(row: list) -> pa.RecordBatch:
    types = [pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int64())]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], ["n", "ids", "vectors", "clusters", "heaps", "totals"])


def unpacked(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of a block, and their clusters."""
    size = len(row["totals"]) // len(row["heaps"]) - 1
    vectors = np.frombuffer(row["vectors"], f"<i{len(row['vectors']) // (row['n'] * size)}").reshape(row["n"], size)
    return vectors, np.frombuffer(row["clusters"], np.int16)


def regrouped(row: dict, centroids: np.ndarray, drift: np.ndarray) -> dict:
    """A block after the centroids have moved. ``drift`` is how far each cluster's gaps have shrunk since the start, at most."""
    heaps, popped = {}, []
    for c, heap in enumerate(row["heaps"]):
        if heap and np.frombuffer(heap, HEAP, 1)["key"][0] <= drift[c]:
            heaps[c] = np.frombuffer(heap, HEAP).tolist()
            while heaps[c] and heaps[c][0][0] <= drift[c]:
                popped.append(heapq.heappop(heaps[c])[1])
    if not popped:
        return row
    vectors, clusters = unpacked(row)
    clusters, totals = clusters.copy(), np.array(row["totals"], np.int64).reshape(len(centroids), -1)
    moved = vectors[popped].astype(np.int64)
    squared = squared_distances(moved, centroids)
    nearest = squared.argmin(axis=1)  # of equal ones, the centroid of the smallest number
    near = np.sqrt(squared[np.arange(len(moved)), nearest])
    squared[np.arange(len(moved)), nearest] = np.iinfo(np.int64).max
    next_near = np.sqrt(squared.min(axis=1))
    keys = next_near - near - MARGIN * (1 + near + next_near) + drift[nearest]

    counted = np.hstack([moved, np.ones((len(moved), 1), np.int64)])
    old = clusters[popped]
    np.subtract.at(totals, old[old >= 0], counted[old >= 0])
    np.add.at(totals, nearest, counted)
    clusters[popped] = nearest
    for key, i, c in zip(keys.tolist(), popped, nearest.tolist(), strict=True):
        if c not in heaps:
            heaps[c] = np.frombuffer(row["heaps"][c], HEAP).tolist()
        heapq.heappush(heaps[c], (key, i))
    kept = [np.array(heaps[c], HEAP).tobytes() if c in heaps else heap for c, heap in enumerate(row["heaps"])]
    return row | {"clusters": clusters.tobytes(), "heaps": kept, "totals": totals.reshape(-1).tolist()}


def clusters(
    embeddings: DataFrame, n_clusters: int, rounds: int, id_col: str = "vec_id", vector_col: str = "embedding", size: int = 64, scale: int = 1024, salt: str = "0"
) -> DataFrame:
    """``(id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` of every vector.

    Components are turned into ``floor(scale * x)``. The first centroids are the vectors of smallest SHA-256 of ``salt:id``, in
    that order. Each round gives every vector to its nearest centroid, of equal ones to the first, and then moves each centroid to
    ``floor(sum / count)`` of its vectors; one without vectors stays. ``distance`` is squared; the inertias are its sums over the
    cluster and over all.

    Vectors of another size, or with NULL or infinite components, are left out. Rows that repeat an id are vectors of their own;
    rows without an id are grouped but never a first centroid. With fewer vectors than ``n_clusters`` there are fewer clusters.
    A component beyond 2**27 after scaling stops the job, since distances would not fit their type.
    """
    vectors = whole_vectors(embeddings, id_col, vector_col, size, scale)
    order = F.sha2(F.concat(F.lit(f"{salt}:"), F.col("id").cast("string")), 256)
    first = vectors.filter("id is not null").orderBy(order, "vector").limit(n_clusters).collect()
    names = [id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    if not first:
        return embeddings.sparkSession.createDataFrame([], f"{id_col} bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    centroids = np.array([r.vector for r in first], np.int64)
    drift = np.zeros(len(centroids))
    blocks = packed(vectors, size, len(centroids))
    old = None
    for step in range(rounds + 1):

        def regroup(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids, drift: np.ndarray = drift) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    row = regrouped(batch.slice(i, 1).to_pylist()[0], centroids, drift)
                    yield block_row(list(row.values()))

        blocks = stored(blocks.mapInArrow(regroup, BLOCKS), "vector-blocks")
        if old is not None:
            discard(old)
        old = blocks
        if step == rounds:
            break
        sums = blocks.select(F.posexplode("totals").alias("place", "n")).groupBy("place").agg(F.sum("n").alias("n")).orderBy("place").collect()
        totals = [int(r.n) for r in sums]
        moved = centroids.copy()
        for c in range(len(centroids)):
            *of_cluster, count = totals[c * (size + 1) : (c + 1) * (size + 1)]
            if count:
                moved[c] = [total // count for total in of_cluster]
        if (moved == centroids).all():  # later rounds would change nothing
            break
        away = np.sqrt(((moved - centroids) ** 2).sum(axis=1).astype(float)) * (1 + MARGIN)
        others = np.array([np.delete(away, c).max(initial=0) for c in range(len(away))])
        centroids, drift = moved, drift + away + others

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                vectors, cluster = unpacked(row)
                away = vectors - centroids[cluster]
                known, ids = np.frombuffer(row["ids"], np.int64).reshape(-1, 2).T
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, mask=known == 0), pa.array(cluster.astype(np.int32)), pa.array(np.einsum("ij,ij->i", away, away))], names[:3]
                )

    found = stored(blocks.mapInArrow(measured, f"{id_col} bigint, cluster int, distance bigint"), "clusters")
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    digest = F.get(F.array(*map(F.lit, digests)), F.col("cluster"))
    inertias = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertias = inertias.crossJoin(F.broadcast(found.agg(F.sum("distance").alias("inertia"))))  # a row a cluster, times one
    return found.join(F.broadcast(inertias), "cluster").withColumn("centroid_sha256", digest).select(names)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of all embeddings after ten rounds."""
    return clusters(read_table(spark, data_dir, "embeddings"), n_clusters=8, rounds=10, salt="3")
