"""Near-duplicate embeddings by cross-polytope hashing.

Each vector is rotated pseudo-randomly (random signs, then a fast Hadamard transform,
three times over) and hashed to the coordinate axis it comes closest to, its sign
included.  A bucket of one table is named by two such hashes; a vector also enters the
buckets it misses by least, so that fewer tables are needed.  Vectors that share a bucket
are compared by their exact cosine, block by block: a bucket of any size is spread over
many tasks, and only counts and one link per vector leave a block, never all pairs.

Cases: vectors that are null, empty or zero, or hold a null or non-finite component, are
linked with nothing, as are vectors of different lengths; equal vectors are compared
once and count each other as links; an empty table gives an empty result; other columns,
labels included, are ignored.  A null vec_id never names a group that has another one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.functions.components import connected_components
from posada.llm.text import mix
from posada.session import ensure_checkpoint_dir

MIN_COSINE = 0.95
TABLES = 6
HASHES = 2
PROBES = 3
NEAREST_AXES = 6
#: Vectors of a bucket that are compared in one task, with themselves or with as many others.  A vector
#: is sent once for each block of its bucket.
BLOCK = 4096
#: Vectors of a block that are compared at a time.
SLICE = 128


def rotate(points: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Apply random signs and a Hadamard transform once per row of ``signs``."""
    n, size = points.shape
    for flips in signs:
        points, half = points * flips, 1
        while half < size:
            pairs = points.reshape(n, size // (2 * half), 2, half)
            left, right = pairs[:, :, 0], pairs[:, :, 1]
            points = np.stack([left + right, left - right], axis=2).reshape(n, size)
            half *= 2
    return points / size ** (len(signs) / 2)


def bucket_keys(points: np.ndarray, tables: int, hashes: int, probes: int) -> np.ndarray:
    """The buckets of unit vectors, ``probes`` for each table; shape (n, tables, probes)."""
    n, size = points.shape
    padded = np.zeros((n, 1 << max(3, (size - 1).bit_length())))
    padded[:, :size] = points
    random = np.random.default_rng(size)
    keys = np.empty((n, tables, probes), np.uint64)
    for table in range(tables):
        name, miss = np.full((n, 1), table * 1_000_003 + size, np.uint64), np.zeros((n, 1))
        for _ in range(hashes):
            turned = rotate(padded, random.choice([-1.0, 1.0], (3, padded.shape[1])))
            both = np.concatenate([turned, -turned], axis=1)
            axes = np.argsort(-both, axis=1, kind="stable")[:, :NEAREST_AXES]
            height = np.take_along_axis(both, axes, axis=1)
            # Every way to go on from the buckets so far, with how far the vector misses it.
            miss = (miss[:, :, None] + (height[:, :1] - height)[:, None, :]).reshape(n, -1)
            name = mix(name[:, :, None] * np.uint64(31) + axes.astype(np.uint64)[:, None, :]).reshape(n, -1)
            best = np.argsort(miss, axis=1, kind="stable")[:, :max(probes, NEAREST_AXES)]
            miss, name = np.take_along_axis(miss, best, axis=1), np.take_along_axis(name, best, axis=1)
        keys[:, table] = name[:, :probes]
    return keys


def _hashed(tables: int, hashes: int, probes: int):
    def run(frames):
        for rows in frames:
            for _, same in rows.groupby(rows["vector"].map(len)):
                points = np.stack(same["vector"].to_list()).astype(np.float64)
                points /= np.abs(points).max(axis=1, keepdims=True)
                points /= np.linalg.norm(points, axis=1, keepdims=True)
                keys = bucket_keys(points, tables, hashes, probes).view(np.int64)
                yield pd.DataFrame({"node": same["node"], "copies": same["copies"],
                                    "unit": [p.tobytes() for p in points], "keys": list(keys.reshape(len(keys), -1))})

    return run


def _compared(min_cosine: float, tables: int):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bucket, low, high = key
        rows = rows.sort_values("node", ignore_index=True)
        points = np.stack([np.frombuffer(u) for u in rows["unit"]])
        keys = np.stack(rows["keys"].to_list()).reshape(len(rows), tables, -1)
        block, copies = rows["block"].to_numpy(), rows["copies"].to_numpy()
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        links, group = np.zeros(len(rows)), np.arange(len(rows))
        linked = np.zeros(len(rows), bool)
        for first in range(0, len(left), SLICE):
            some = left[first:first + SLICE]
            a, b = np.nonzero(points[some] @ points[right].T >= min_cosine)
            a, b = some[a], right[b]
            if low == high:
                a, b = a[a < b], b[a < b]
            linked[a] = linked[b] = True
            for start in range(0, len(a), 20_000):
                x, y = a[start:start + 20_000], b[start:start + 20_000]
                shared = keys[x][:, :, :, None] == keys[y][:, :, None, :]
                named = np.where(shared, keys[x][:, :, :, None], np.iinfo(np.int64).max)
                # A pair may share several buckets; it counts in the one with the least name.
                once = named.min(axis=(1, 2, 3)) == bucket
                links += np.bincount(x[once], copies[y[once]], len(rows)) + np.bincount(y[once], copies[x[once]], len(rows))
            # Earlier slices live on as one link from each vector to the first of its group.
            a, b, before = np.append(a, np.arange(len(rows))), np.append(b, group), None
            while before is None or (group != before).any():
                before = group.copy()
                least = np.minimum(group[a], group[b])
                np.minimum.at(group, a, least)
                np.minimum.at(group, b, least)
                group = group[group]
        return pd.DataFrame({"node": rows["node"].to_numpy()[linked], "links": links[linked].astype(np.int64),
                             "near": rows["node"].to_numpy()[group[linked]]})

    return run


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, tables: int = TABLES,
                 hashes: int = HASHES, probes: int = PROBES, block: int = BLOCK) -> DataFrame:
    """Links of every vector to those with a cosine of at least ``min_cosine``.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns per row ``vec_id``, ``n_links``
    (other vectors linked directly), ``component_id`` (the smallest vec_id reachable over
    links, its own included) and ``kept`` (whether that is its own).  With the defaults a
    pair at 0.95 in 64 dimensions is found with a probability above 0.9999.  Two hashes
    suit up to some ten million vectors; use one more for each hundredfold beyond, and
    twice the tables.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = finite & F.exists(vector, lambda x: x != 0)
    rows = vectors.select("vec_id", F.when(usable, vector).alias("vector"))
    digest = F.when(F.col("vector").isNotNull(), F.struct(
        F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b")))
    rows = rows.withColumn("digest", digest)
    distinct = (rows.where("digest IS NOT NULL").groupBy("digest")
                .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
                .withColumn("node", F.monotonically_increasing_id()).checkpoint())
    hashed = distinct.select("node", "copies", "vector").mapInPandas(
        _hashed(tables, hashes, probes), "node long, copies long, unit binary, keys array<long>").checkpoint()

    entries = hashed.select("node", F.explode("keys").alias("bucket"))
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / block)
    # Each vector meets all blocks of its bucket; a pair of blocks is one group.
    met = (entries.join(sizes.hint("rebalance"), "bucket")
           .select("bucket", "node", F.pmod(F.xxhash64("node"), blocks).alias("block"),
                   F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
           .select("bucket", "node", "block", F.least("block", "other").alias("low"),
                   F.greatest("block", "other").alias("high")))
    found = (met.join(hashed, "node").groupBy("bucket", "low", "high")
             .applyInPandas(_compared(min_cosine, tables), "node long, links long, near long").checkpoint())
    groups = connected_components(found.select("node", "near"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    grouped = (distinct.select("digest", "vec_id", "copies", "node").join(links, "node", "left")
               .join(groups, "node", "left").withColumn("root", F.coalesce("root", "node")))
    names = grouped.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    n_links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    named = grouped.join(names, "root").select("digest", n_links, "component_id")
    component = F.coalesce("component_id", "vec_id")
    return (rows.select("vec_id", "digest").join(named.hint("rebalance"), "digest", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept")))
