"""Near-duplicate documents by a chosen-path similarity join over MinHash tokens.

Two documents are linked when the sets of their five-word shingles have a Jaccard
similarity of at least a threshold.  Candidates are found as follows.  Each distinct
shingle set gets MinHash tokens, any one of which two sets share with a probability equal
to their similarity.  Several independent trees branch the sets: a node picks a token
position by hashing its own path, and its sets go to one child per token value there; now
and then a node picks two positions, so that a pair at the threshold is expected to stay
together in one child per level.  Sets that meet in a small node are compared with each
other.  In a larger node all are compared with one of them, the pivot.  Sets that links
then put into one group need no more comparison with each other.  What is left in a node,
the few sets outside its main group, is compared with all of it; if they are many, the
node branches on instead.  A group of a million near copies thus costs a small multiple of
a million comparisons, not their square.

Every candidate pair is confirmed on the full sets, so no pair below the threshold is
linked.  A pair at a threshold of 85% is missed by all of the default 12 trees with a
probability of about 1e-5, a closer one less often.  That holds for the first four levels;
in nodes that branch on it grows, to about 1e-4 after six levels and 2e-3 after ten.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.functions.components import connected_components
from posada.llm.text import blocks, mix, shingle_sets
from posada.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
TREES = 12
LEVELS = 4
TOKENS = 96
SMALL_NODE = 12
MOST_OTHERS = 1_000
BLOCK = 256
#: How many ids of texts to compare are sent to every executor, some 80 bytes each.
SENT_IDS = 1_000_000

_FACTORS = np.random.default_rng(5).integers(1, 2**63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def minhash_tokens(sets: list[np.ndarray]) -> np.ndarray:
    """``TOKENS`` MinHash values of each set, one row per set; no set may be empty."""
    tokens = np.empty((len(sets), TOKENS), np.uint64)
    first = 0
    while first < len(sets):
        end, size = first, 0
        while end < len(sets) and (end == first or size + len(sets[end]) < 100_000):
            size, end = size + len(sets[end]), end + 1
        joined = np.concatenate(sets[first:end])
        starts = np.cumsum([0, *map(len, sets[first:end - 1])])
        for k in range(TOKENS):
            tokens[first:end, k] = np.minimum.reduceat(joined * _FACTORS[k], starts)
        first = end
    return (mix(tokens) >> np.uint64(32)).astype(np.uint32)


def set_ids(sets: list[np.ndarray]) -> list[bytes | None]:
    """A 128-bit digest of each set; None for an empty one."""
    joined = np.concatenate([*sets, np.zeros(1, np.uint64)])
    starts = np.cumsum([0, *map(len, sets)])
    digest = np.empty((len(sets), 2), np.uint64)
    for k in range(2):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(joined + np.uint64(k + 1)))])
        digest[:, k] = sums[starts[1:]] - sums[starts[:-1]]
    return [d.tobytes() if len(s) else None for d, s in zip(digest, sets)]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, texts in blocks(batch.column("text")):
            sets = shingle_sets(texts, SHINGLE_WORDS)
            full = [k for k, s in enumerate(sets) if len(s)]
            tokens: list[bytes | None] = [None] * len(sets)
            if full:
                for k, row in zip(full, minhash_tokens([sets[k] for k in full])):
                    tokens[k] = row.tobytes()
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").slice(first, end - first),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_id": pa.array(set_ids(sets), pa.binary()),
                "tokens": pa.array(tokens, pa.binary())})


def _set_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, texts in blocks(batch.column("text")):
            yield pa.RecordBatch.from_pydict({
                "set_id": pa.array(set_ids(shingle_sets(texts, SHINGLE_WORDS)), pa.binary()),
                "text": batch.column("text").slice(first, end - first)})


def _branch(threshold: float, levels: int):
    """A function that sends each member of a node ``levels`` levels down its tree."""
    second = np.uint64(int((1 / threshold - 1) * 2**32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            tokens = np.frombuffer(b"".join(batch.column("tokens").to_pylist()), np.uint32)
            tokens = tokens.reshape(-1, TOKENS).astype(np.uint64)
            row = np.arange(batch.num_rows)
            node = batch.column("node").to_numpy().astype(np.int64).view(np.uint64)
            for _ in range(levels):
                draw = mix(node + np.uint64(1))
                down = lambda r, n, d: mix(n ^ mix(tokens[r, (d % np.uint64(TOKENS)).astype(int)]
                                                   + (d << np.uint64(32))))
                twice = (draw >> np.uint64(32)) < second
                other = mix(draw)[twice]
                row, node = (np.concatenate([row, row[twice]]),
                             np.concatenate([down(row, node, draw), down(row[twice], node[twice], other)]))
            yield pa.RecordBatch.from_pydict({
                "node": pa.array(node.view(np.int64)), "num": batch.column("num").take(pa.array(row))})

    return run


def _compare(percent: int):
    """A function that keeps the pairs of texts that their full shingle sets confirm."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                sides = [[s for _, _, texts in blocks(part.column(name)) for s in shingle_sets(texts, SHINGLE_WORDS)]
                         for name in ("text_a", "text_b")]
                common = [len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(*sides)]
                linked = [100 * n >= percent * (len(a) + len(b) - n) for n, a, b in zip(common, *sides)]
                yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def _node_pairs(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The pairs to compare in each node, and the members of the larger nodes."""
    order = F.xxhash64("node")  # in each node another set comes first
    nodes = (members.groupBy("node").agg(F.count("*").alias("size"), F.min(F.col("num").bitwiseXOR(order)).alias("least"))
             .where("size > 1").select("node", "size", F.col("least").bitwiseXOR(order).alias("pivot")))
    # Rebalanced, so that the join deals both sides anew and can split a node with very many sets.
    active = members.join(nodes.hint("rebalance"), "node").checkpoint()
    small = (active.where(F.col("size") <= SMALL_NODE).groupBy("node").agg(F.collect_list("num").alias("sets"))
             .select(F.explode("sets").alias("a"), "sets").select("a", F.explode("sets").alias("b")).where("a < b"))
    large = active.where(F.col("size") > SMALL_NODE).select("node", "num", "pivot")
    stars = large.where("num <> pivot").select(F.least("num", "pivot").alias("a"), F.greatest("num", "pivot").alias("b"))
    return small.union(stars).distinct(), large


def _sort_out(large: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The members of nodes to compare now, dealt into blocks, and those of nodes to branch on.

    In each node most sets belong to one group by now; only the others still have to be
    compared, with all.  So the members are dealt into blocks, and the others join each one.
    Nodes of a single group are finished.
    """
    groups = groups.select(F.col("node").alias("num"), "root")
    placed = (large.select("node", "num").join(groups, "num", "left")
              .select("node", "num", F.coalesce("root", "num").alias("root")).checkpoint())
    nodes = (placed.groupBy("node", "root").agg(F.count("*").alias("n"))
             .groupBy("node").agg(F.sum("n").alias("size"), F.max(F.struct("n", "root")).alias("main"))
             .where("main.n < size").select("node", "size", F.col("size") - F.col("main.n"), F.col("main.root"))
             .toDF("node", "size", "others", "main"))
    mixed = placed.join(nodes.hint("rebalance"), "node").withColumn("other", F.col("root") != F.col("main"))
    blocks_ = F.ceil(F.col("size") / BLOCK)
    own = F.pmod(F.xxhash64("num"), blocks_)
    all_blocks = F.sequence(F.lit(0).cast("long"), blocks_ - 1)
    ready = (mixed.where(F.col("others") <= MOST_OTHERS)
             .select("node", "num", "root", "other", own.alias("own"),
                     F.explode(F.when(F.col("other"), all_blocks).otherwise(F.array(own))).alias("block")))
    return ready, mixed.where(F.col("others") > MOST_OTHERS).select("node", "num")


def _compare_block(percent: int):
    """A function that links each of a block's other sets to one set of every group it is near."""
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        sets = [s for _, _, texts in blocks(rows.column("text")) for s in shingle_sets(texts, SHINGLE_WORDS)]
        sizes = np.array([len(s) for s in sets])
        values, at = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.cumsum([0, *sizes[:-1]])
        groups = rows.column("root").to_numpy()
        here = (rows.column("own").to_numpy() == rows.column("block").to_numpy())
        marked, left, right = np.zeros(len(values), np.int64), [], []
        for k in np.flatnonzero(rows.column("other").to_numpy(zero_copy_only=False)):
            mine = at[starts[k]:starts[k] + sizes[k]]
            marked[mine] = 1
            common = np.add.reduceat(marked[at], starts)
            marked[mine] = 0
            near = np.flatnonzero((100 * common >= percent * (sizes + sizes[k] - common)) & here & (groups != groups[k]))
            near = near[np.unique(groups[near], return_index=True)[1]]
            left += [k] * len(near)
            right += near.tolist()
        ids = rows.column("num")
        return pa.table({"a": ids.take(pa.array(left, pa.int64())), "b": ids.take(pa.array(right, pa.int64()))})

    return run


def near_duplicates(docs: DataFrame, percent: int = 80, trees: int = TREES) -> DataFrame:
    """The near-duplicate group of every document, linked at ``percent`` similarity.

    ``docs`` has ``doc_id``, of any type with an order, and ``text``; the result has, for each of its rows,
    ``doc_id``, ``n_shingles`` (size of the shingle set), ``component_id`` (the smallest
    doc_id that can be reached over links, its own included) and ``kept`` (whether that is
    its own).  Words are runs of other than ASCII white space, with A-Z lower-cased.

    Cases: a null, empty or wordless text has no shingles and is linked with nothing; a
    text of fewer than five words has one shingle, its whole word sequence; repeated rows
    are copies of each other; a null doc_id is passed on, never names a group that has
    another doc_id, and is kept only in a group of its own; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sketches = (docs.mapInArrow(_sketch, f"doc_id {id_type}, n_shingles long, set_id binary, tokens binary")
                .persist(StorageLevel.DISK_ONLY))
    # Numbers stand for the sets from here on; the checkpoint fixes them.
    sets = (sketches.where("set_id IS NOT NULL").groupBy("set_id")
            .agg(F.min("doc_id").alias("doc_id"), F.first("tokens").alias("tokens"))
            .withColumn("num", F.monotonically_increasing_id()).checkpoint())

    roots = F.explode(F.transform(F.sequence(F.lit(1), F.lit(trees)), lambda t: F.xxhash64(t)))
    entering = sets.select("num", "tokens", roots.alias("node"))
    texts, groups, levels = None, None, LEVELS
    while True:
        members = entering.mapInArrow(_branch(percent / 100, levels), "node long, num long")
        pairs, large = _node_pairs(members)
        pairs = pairs.checkpoint()
        if texts is None:
            # Whatever is compared later met another set in the first nodes.
            met = pairs.select(F.explode(F.array("a", "b")).alias("num")).distinct()
            chosen = sets.join(met, "num", "left_semi").select("num", "set_id", "doc_id").checkpoint()
            # Sending the ids to the documents spares a shuffle of all their texts.
            ids = chosen.select("doc_id")
            ids = F.broadcast(ids) if chosen.count() <= SENT_IDS else ids
            texts = (docs.join(ids, docs.doc_id.eqNullSafe(ids.doc_id), "left_semi")
                     .mapInArrow(_set_texts, "set_id binary, text string")
                     .groupBy("set_id").agg(F.first("text").alias("text"))
                     .join(chosen, "set_id").select("num", "text").persist(StorageLevel.DISK_ONLY))
        side = lambda s: texts.select(F.col("num").alias(s), F.col("text").alias(f"text_{s}"))
        found = (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
                 .mapInArrow(_compare(percent), "a long, b long"))
        groups = connected_components(found if groups is None else groups.union(found))
        if large.isEmpty():
            break
        ready, rest = _sort_out(large, groups)
        found = (ready.join(texts, "num").groupBy("node", "block")
                 .applyInArrow(_compare_block(percent), "a long, b long"))
        groups = connected_components(groups.union(found))
        rest = rest.checkpoint()
        if rest.isEmpty():
            break
        entering = rest.join(sets.select("num", "tokens"), "num").select("num", "tokens", "node").checkpoint()
        levels = 2
    texts.unpersist()
    grouped = (sets.join(groups, sets.num == groups.node, "left")
               .select("set_id", "doc_id", F.coalesce("root", "num").alias("root")))
    names = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = grouped.join(names, "root").select("set_id", "component_id")
    component = F.coalesce("component_id", "doc_id")
    return (sketches.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    component.eqNullSafe(F.col("doc_id")).alias("kept")))
