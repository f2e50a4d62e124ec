"""A Merkle tree over a table's rows, and for every row the proof that it belongs to it.

Rows are leaves, ordered within their group; pairs of neighbours are hashed into their
parent until one node of the group remains, and the groups' nodes likewise into the root.
The tree is stored as records that lead from a digest to what lies below it.  One record
spans four levels, which is one hexadecimal digit of a leaf's rank.  Requests for leaves go
down from the root together, one digit at a time, and take up the nodes that they pass by;
the parts of the path are put in reverse at the end, as a proof starts at the leaf.

Only digests are shuffled, never texts.  A record holds at most sixteen children, so a group
of any size is spread over many tasks; each digit shortens the table to a sixteenth.

Cases: null fields have a digest of their own, different from empty texts; rows without an
id come first in their group; equal rows are leaves of their own, with equal digests; rows
without a group form one, which comes first; a group of one row has that leaf as its node;
an empty table gives an empty result; columns not asked for are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posada.functions.numbering import sequence_number
from posada.session import ensure_checkpoint_dir

DIGIT = 4


def _shifted(number: Column, places: Column) -> Column:
    return F.call_function("shiftright", number, places)


def leaf_digest(*fields: Column) -> Column:
    """The digest of a row: each field with its length in bytes, so that no two rows read alike."""
    text = [field.cast("string") for field in fields]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.sha2(F.concat(*sized), 256)


def _parents(nodes: Column) -> Column:
    pairs = F.sequence(F.lit(1), F.size(nodes), F.lit(2))
    return F.transform(pairs, lambda first: F.sha2(F.array_join(F.slice(nodes, first, 2), ""), 256))


def _levels(children: Column, total: Column) -> Column:
    """The children of a record and the nodes above them, up to the one that stands for all.

    ``total`` is the number of nodes in the whole group at the children's level; the group is
    hashed only while it has several.
    """
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(DIGIT - 1)), F.array(children),
        lambda levels, k: F.when(_shifted(total - 1, k) > 0, F.concat(
            levels, F.array(_parents(F.element_at(levels, -1))))).otherwise(levels))


def _records(leaves: DataFrame) -> list[DataFrame]:
    """The tree above ``leaves``, one table of records per digit, the last one with the groups' roots.

    ``leaves`` has ``tree``, ``rank`` (from 0), ``total`` (leaves in the tree) and ``digest``.
    """
    most = leaves.agg(F.max("total")).first()[0] or 1
    found, nodes = [], leaves
    for _ in range(len(f"{most - 1:x}")):
        children = F.transform(F.sort_array(F.collect_list(F.struct("rank", "digest"))), lambda node: node["digest"])
        record = (nodes.groupBy("tree", _shifted(F.col("rank"), F.lit(DIGIT)).alias("rank"))
                  .agg(children.alias("children"), F.max("total").alias("total"))
                  .select("tree", "rank", "total", _levels(F.col("children"), F.col("total")).alias("levels")))
        found.append(record.withColumn("digest", F.element_at("levels", -1)[0]).checkpoint())
        nodes = found[-1].withColumn("total", _shifted(F.col("total") - 1, F.lit(DIGIT)) + 1)
    return found


def _passed(levels: Column, digit: Column) -> Column:
    """What a request passes by in one record, from the bottom up: the nodes before and after its own."""
    none = F.lit("")

    def beside(nodes: Column, k: Column) -> Column:
        place = _shifted(digit, k)
        first = place % 2 == 0
        return F.struct(F.when(first, none).otherwise(F.get(nodes, place - 1)).alias("before"),
                        F.when(first, F.coalesce(F.get(nodes, place + 1), none)).otherwise(none).alias("after"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), beside)


def _opened(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Look up the records that requests have reached; equal subtrees share one record."""
    return requests.join(records.groupBy("digest").agg(F.first("levels").alias("levels")), "digest")


def _descended(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Send requests one digit down, to all children of their records."""
    kept = [name for name in requests.columns if name not in ("digest", "rank", "path")]
    return (_opened(requests, records)
            .select(*kept, "rank", "path", "levels", F.posexplode(F.col("levels")[0]).alias("digit", "digest"))
            .select(*kept, "digest", (F.col("rank") * (1 << DIGIT) + F.col("digit")).alias("rank"),
                    F.concat("path", F.array(_passed(F.col("levels"), F.col("digit")))).alias("path")))


def with_proofs(leaves: DataFrame, group: str = "lang", order: str = "doc_id") -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that have a digest ``leaf``.

    ``subroot`` is the node of the row's group.  ``proof`` lists from the leaf to the root
    what is hashed together with the row's own node: the digests before and after it.
    """
    ensure_checkpoint_dir(leaves.sparkSession)
    columns, first = leaves.columns, lambda name: F.col(name).asc_nulls_first()
    rows = leaves.select(F.col(group).alias("group"), F.col(order).alias("order"), "leaf", F.struct("*").alias("row")).checkpoint()
    groups = sequence_number(rows.groupBy("group").agg(F.count("*").alias("total")), [first("group")], name="tree")
    groups = groups.withColumn("tree", F.col("tree") - 1).checkpoint()
    ranked = sequence_number(rows, [first("order"), F.col("leaf").asc()], ["group"], name="rank").alias("r")
    ranked = (ranked.join(groups.alias("g"), F.col("r.group").eqNullSafe(F.col("g.group")))
              .select("tree", (F.col("rank") - 1).alias("rank"), "total", "row", F.col("leaf").alias("digest")).checkpoint())

    records = _records(ranked.drop("row"))
    above = _records(records[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("rank"),
                                        F.lit(groups.count()).alias("total"), "digest"))

    requests = above[-1].select("digest", F.col("digest").alias("root"), "rank", F.array().cast(
        "array<array<struct<before:string,after:string>>>").alias("path"))
    for step in reversed(above):
        requests = _descended(requests, step)
    requests = requests.select("digest", "root", F.col("digest").alias("subroot"), F.col("rank").alias("tree"),
                               F.lit(0).cast("long").alias("rank"), "path")
    for step in reversed(records[1:]):
        requests = _descended(requests, step)
    reached = _opened(requests, records[0]).drop("digest").withColumnRenamed("rank", "record")
    digit = F.col("rank").bitwiseAND((1 << DIGIT) - 1).cast("int")
    proof = F.flatten(F.reverse(F.concat("path", F.array(_passed(F.col("levels"), digit)))))
    return (ranked.select("tree", "rank", "row", _shifted(F.col("rank"), F.lit(DIGIT)).alias("record"))
            .join(reached, ["tree", "record"])
            .select(*[F.col("row")[name].alias(name) for name in columns], "subroot", "root", proof.alias("proof")))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by its proof."""
    return F.aggregate(proof, leaf, lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """One digest for a whole proof."""
    return F.sha2(F.array_join(F.transform(proof, lambda beside: F.concat(beside["before"], beside["after"])), ""), 256)
