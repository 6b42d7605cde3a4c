"""K-means clusters of vectors, with a vantage-point tree over the centroids.

Components become integers (``floor(256 * x)``), and all distances and means are exact, so a
rerun on any number of tasks gives the same clusters. Each round builds a new tree over
the centroids and sends it to every task. A vector searches it best first: it always goes on with the part
of the tree that may hold the nearest centroid, and ends when every remaining part is farther
away than the best centroid found. Parts at exactly that distance are still searched, since a
centroid with a smaller number wins a tie. Tasks search for a batch of vectors at once.
They return one sum per cluster, so a round moves at most ``k`` rows per task.

Defined results: vectors are left out when they are null, have another number of components than
``size``, or hold a component that is null, not finite or above ``2**19`` in size, for which
distances would not fit 64 bits. With fewer than ``k`` vectors every one starts a
cluster. A cluster that loses all its vectors keeps its centroid. Repeated rows count again. A
vector without an id starts a cluster only when the others are too few. No vectors give an
empty result. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.storage import stored
from farelake.sources.tables import read_table

# Ship this module's code inside the serialized functions, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCALE = 256
MAX_COMPONENT = 1 << 19
LEAF_CENTROIDS = 8
# Vectors are searched in batches of this many rows, which bounds the scratch arrays.
BATCH_ROWS = 4096


@dataclass(frozen=True)
class Node:
    """Part of the tree: centroids to compare, and the parts within and beyond a radius of the first one."""

    centroids: np.ndarray
    # (part, least distance, greatest distance) of the centroids in it from ``centroids[0]``.
    parts: tuple[tuple[int, float, float], ...] = ()


def vantage_point_tree(centroids: np.ndarray, leaf: int = LEAF_CENTROIDS) -> list[Node]:
    """The tree's nodes, root first. Every centroid is compared in exactly one node."""
    nodes: list[Node | None] = [None]
    waiting = [(0, np.arange(len(centroids)))]
    while waiting:
        at, members = waiting.pop()
        if len(members) <= leaf:
            nodes[at] = Node(members)
            continue
        vantage, others = members[:1], members[1:]
        distance = np.sqrt(((centroids[others] - centroids[vantage]) ** 2).sum(axis=1).astype(float))
        order = np.argsort(distance, kind="stable")
        parts = []
        for half in np.array_split(order, min(2, len(order))):
            parts.append((len(nodes), float(distance[half].min()), float(distance[half].max())))
            waiting.append((len(nodes), others[half]))
            nodes.append(None)
        nodes[at] = Node(vantage, tuple(parts))
    return nodes


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray, tree: list[Node]) -> tuple[np.ndarray, np.ndarray]:
    """``(number of the nearest centroid, squared distance)`` of every vector.

    ``bound[v, n]`` is the least distance that vector ``v`` can have to a centroid below node
    ``n``, or infinite while the node isn't waiting to be searched.
    """
    count = len(vectors)
    best = np.full(count, np.iinfo(np.int64).max)
    nearest = np.full(count, len(centroids), dtype=np.int64)
    bound = np.full((count, len(tree)), np.inf)
    bound[:, 0] = 0
    searching = np.arange(count)
    while len(searching):
        following = bound[searching].argmin(axis=1)
        least = bound[searching, following]
        # Roots of distances are rounded; the margin keeps parts that only seem to be farther away.
        go_on = least <= np.sqrt(best[searching].astype(float)) * (1 + 1e-9) + 1e-6
        go_on &= np.isfinite(least)
        searching, following = searching[go_on], following[go_on]
        for at in np.unique(following):
            node, rows = tree[at], searching[following == at]
            bound[rows, at] = np.inf
            for i, number in enumerate(node.centroids):
                squared = ((vectors[rows] - centroids[number]) ** 2).sum(axis=1)
                closer = (squared < best[rows]) | ((squared == best[rows]) & (number < nearest[rows]))
                best[rows[closer]], nearest[rows[closer]] = squared[closer], number
                if i == 0:
                    away = np.sqrt(squared.astype(float))
            for part, low, high in node.parts:
                bound[rows, part] = np.maximum(np.maximum(low - away, away - high), 0)
    return nearest, best


def _matrices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), BATCH_ROWS):
            piece = batch.slice(start, BATCH_ROWS)
            yield piece, piece.column("components").flatten().to_numpy().reshape(-1, size)


def integer_vectors(vectors: DataFrame, size: int, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id, components``: the usable vectors with their components as integers."""
    usable = F.size(vector_col) == size
    within = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) <= MAX_COMPONENT, F.lit(False)))
    return vectors.filter(F.coalesce(usable & within, F.lit(False))).select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE).cast("long")).alias("components"),
    )


def first_centroids(kept: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest SHA-256 with ``seed`` in front."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = kept.orderBy(key.asc_nulls_last(), "components").limit(k).select("components").collect()
    return np.array([r["components"] for r in rows], dtype=np.int64)


def next_centroids(kept: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floored means of the vectors nearest to each centroid."""
    tree, size = vantage_point_tree(centroids), centroids.shape[1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), size + 1), dtype=np.int64)
        for _, matrix in _matrices(batches, size):
            nearest, _ = nearest_centroids(matrix, centroids, tree)
            for number in np.unique(nearest):
                members = matrix[nearest == number]
                total[number, 0] += len(members)
                total[number, 1:] += members.sum(axis=0)
        used = np.flatnonzero(total[:, 0])
        for number in used:
            yield pa.RecordBatch.from_pydict({
                "cluster": pa.array([number] * (size + 1), pa.int32()),
                "place": pa.array(range(size + 1), pa.int32()),
                "total": pa.array(total[number]),
            })

    # Decimals, since the sums of all tasks may exceed 64 bits.
    merged = kept.mapInArrow(sums, "cluster int, place int, total long").groupBy("cluster", "place").agg(
        F.sum(F.col("total").cast("decimal(20,0)")).alias("total")
    )
    means: dict[int, dict[int, int]] = {}
    for row in merged.collect():  # k clusters of size + 1 numbers
        means.setdefault(row["cluster"], {})[row["place"]] = int(row["total"])
    following = centroids.copy()
    for number, total in means.items():
        following[number] = [total[place] // total[0] for place in range(1, size + 1)]
    return following


def assigned_vectors(kept: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id, cluster, distance``: every vector's nearest centroid and squared distance."""
    tree, size = vantage_point_tree(centroids), centroids.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, matrix in _matrices(batches, size):
            nearest, distance = nearest_centroids(matrix, centroids, tree)
            yield pa.RecordBatch.from_arrays(
                [piece.column("vec_id"), pa.array(nearest, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"]
            )

    return kept.mapInArrow(assign, "vec_id long, cluster int, distance long")


def cluster_vectors(
    vectors: DataFrame, k: int = 40, rounds: int = 5, size: int = 64, seed: int = 2, id_col: str = "vec_id", vector_col: str = "embedding"
) -> tuple[DataFrame, np.ndarray]:
    """The assigned vectors (see :func:`assigned_vectors`) and the final centroids."""
    kept = stored(integer_vectors(vectors, size, id_col, vector_col), "integer-vectors")
    centroids = first_centroids(kept, k, seed).reshape(-1, size)
    if len(centroids) == 0:
        return kept.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    for _ in range(rounds):
        centroids = next_centroids(kept, centroids)
    return stored(assigned_vectors(kept, centroids), "assigned-vectors"), centroids


def described_clusters(vectors: DataFrame, **parameters: int) -> DataFrame:
    """Every vector's cluster and distance, with the inertia and the digest of its cluster."""
    assigned, centroids = cluster_vectors(vectors, **parameters)
    # One row per cluster.
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = assigned.sparkSession.createDataFrame(
        [(i, own, sum(inertia.values()), digests[i]) for i, own in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def vector_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of all embeddings."""
    return described_clusters(read_table(spark, tables_dir, "embeddings"))
