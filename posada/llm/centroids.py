"""K-means over integer vectors, with exact distances and repeatable ties.

Each round the centroids are put into a vantage-point tree and broadcast.  Every vector
searches the tree from its most promising branch on and leaves out a branch only when no
centroid in it can be as near as the nearest one found so far.

The centroids are the only thing that the driver or a task holds whole: ``k`` times the
number of components, which does not grow with the vectors.  Vectors are read once per
round and never shuffled; each task sends one sum per centroid and component.

Cases: vectors that are null, of another length, or that hold a null, NaN or infinite
component are left out; repeated rows count each; of equally near centroids the one with
the smaller number wins; a centroid without vectors stays where it is; with fewer vectors
than ``k`` each starts a centroid; an empty table gives an empty result.  Components are
held to what fits ``LIMIT``, so that every squared distance fits a long.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posada.session import ensure_checkpoint_dir

#: The largest size of a component; distances of 64 such components still fit a long.
LIMIT = 1 << 27
LEAF_SIZE = 4
_BOUNDS_AT_ONCE = 1 << 21


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    apart = a - b
    return np.einsum("ij,ij->i", apart, apart)


class VantageTree:
    """Centroids halved again and again by their distance from one of them."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        self.nodes: list[tuple[np.ndarray, list[tuple[int, float, float]]]] = []
        self._add(np.arange(len(centroids)))

    def _add(self, members: np.ndarray) -> int:
        """Add a node for some centroids; returns its number.

        A node holds the centroids to compare, the vantage point alone or all of a leaf, and
        its branches with their least and greatest distance from the vantage point.
        """
        node = len(self.nodes)
        self.nodes.append((members, []))
        if len(members) > LEAF_SIZE:
            vantage, rest = members[:1], members[1:]
            away = np.sqrt(_squared(self.centroids[rest], self.centroids[vantage]))
            order = np.argsort(away, kind="stable")
            halves = np.array_split(order, 2)
            self.nodes[node] = (vantage, [(self._add(rest[h]), away[h[0]], away[h[-1]]) for h in halves])
        return node

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the centroid nearest to each vector."""
        step = max(1, _BOUNDS_AT_ONCE // len(self.nodes))
        parts = [self._search(vectors[k:k + step]) for k in range(0, len(vectors), step)]
        return tuple(np.concatenate(found) for found in zip(*parts)) if parts else (np.zeros(0, np.int64),) * 2

    def _search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        number = np.full(len(vectors), len(self.centroids))
        # The least distance at which each branch can hold a centroid; infinite when closed.
        bound = np.full((len(vectors), len(self.nodes)), np.inf)
        bound[:, 0] = 0
        searching = np.arange(len(vectors))
        while len(searching):
            branch = bound[searching].argmin(axis=1)
            # A branch that can only be as near as the best is searched too: it may hold a tie.
            open_ = bound[searching, branch] <= np.sqrt(best[searching])
            searching, branch = searching[open_], branch[open_]
            for node in np.unique(branch):
                rows = searching[branch == node]
                bound[rows, node] = np.inf
                members, branches = self.nodes[node]
                for member in members:
                    distance = _squared(vectors[rows], self.centroids[member])
                    nearer = (distance < best[rows]) | ((distance == best[rows]) & (member < number[rows]))
                    best[rows[nearer]], number[rows[nearer]] = distance[nearer], member
                away = np.sqrt(distance)
                for child, least, most in branches:
                    # Square roots are rounded; the bound gives way by more than that.
                    bound[rows, child] = np.maximum(away - most, least - away) - 1e-12 * (away + most)
        return number, best


def whole_vectors(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``, the floor of ``scale`` times each component of ``embedding``."""
    embedding = F.col("embedding").cast("array<double>")
    finite = F.forall(embedding, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    held = lambda x: F.greatest(F.least(F.floor(x * scale), F.lit(LIMIT)), F.lit(-LIMIT)).cast("long")
    return (vectors.where((F.size(embedding) == width) & finite)
            .select("vec_id", F.transform(embedding, held).alias("vector")))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(tree) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = tree.value.centroids
        total, count = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            vectors = _matrix(batch.column("vector"))
            cluster, _ = tree.value.nearest(vectors)
            np.add.at(total, cluster, vectors)
            count += np.bincount(cluster, minlength=len(centroids))
        used = np.flatnonzero(count)
        places = centroids.shape[1]
        yield pa.RecordBatch.from_pydict({
            "cluster": np.repeat(used, places), "place": np.tile(np.arange(places), len(used)),
            "total": total[used].ravel(), "count": np.repeat(count[used], places)})

    return run


def fit_centroids(vectors: DataFrame, start: np.ndarray, rounds: int) -> np.ndarray:
    """``start`` moved ``rounds`` times to the floored means of the vectors nearest to each."""
    centroids, context = start, vectors.sparkSession.sparkContext
    for _ in range(rounds):
        tree = context.broadcast(VantageTree(centroids))
        sums = vectors.select("vector").mapInArrow(_sums(tree), "cluster long, place long, total long, count long")
        exact = F.sum(F.col("total").cast("decimal(20,0)")).alias("total")
        moved = centroids.copy()
        for row in sums.groupBy("cluster", "place").agg(exact, F.sum("count").alias("count")).collect():
            moved[row.cluster, row.place] = int(row.total) // row["count"]
        centroids = moved
        tree.unpersist()
    return centroids


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, number of the nearest centroid and squared distance from it."""
    tree = vectors.sparkSession.sparkContext.broadcast(VantageTree(centroids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = tree.value.nearest(_matrix(batch.column("vector")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(run, "vec_id long, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, k: int, rounds: int, order: Column, width: int = 64,
                    scale: int = 256) -> DataFrame:
    """Group the vectors of ``embedding`` around ``k`` centroids.

    The first ``k`` vectors by ``order``, an expression over ``vec_id``, are the first
    centroids.  Returns per vector ``vec_id``, ``cluster``, ``distance`` (squared), the
    distance summed over its cluster (``cluster_inertia``) and over all (``inertia``), and
    the final ``centroid``.  ``vectors`` is read ``rounds`` + 2 times, so pass a stored table.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    whole = whole_vectors(vectors, width, scale)
    start = whole.orderBy(order.asc_nulls_last(), "vector").limit(k).collect()
    centroids = fit_centroids(whole, np.array([r.vector for r in start], np.int64).reshape(-1, width), rounds)
    found = assign(whole, centroids).checkpoint()
    inertia = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("sum")).collect()
    total = sum(int(r["sum"]) for r in inertia)
    clusters = spark.createDataFrame(
        [(r.cluster, int(r["sum"]), total, centroids[r.cluster].tolist()) for r in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return (found.join(F.broadcast(clusters), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"))
