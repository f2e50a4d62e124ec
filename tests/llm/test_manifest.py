"""The manifest against hashing the tree level by level in plain Python."""

import hashlib

from pyspark.sql import functions as F

from posada.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root above some nodes and, for each, what it is hashed with on its way up."""
    proofs, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, place in zip(proofs, places):
            run = nodes[place - place % 2:place - place % 2 + 2]
            proof.append(("".join(run[:place % 2]), "".join(run[place % 2 + 1:])))
        places = [p // 2 for p in places]
        nodes = [digest(*nodes[k:k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0], proofs


def plain_proofs(rows):
    groups = sorted({g for _, g, _ in rows}, key=lambda g: (g is not None, (g or "").encode()))
    members = [sorted([r for r in rows if r[1] == g], key=lambda r: (r[0] is not None, r[0] or 0, r[2])) for g in groups]
    trees = [plain_tree([leaf for *_, leaf in m]) for m in members]
    root, above = plain_tree([subroot for subroot, _ in trees])
    return [(i, g, leaf, subroot, root, proof + top) for m, (subroot, proofs), top in zip(members, trees, above)
            for (i, g, leaf), proof in zip(m, proofs)]


def proofs(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, lang string, leaf string").repartition(3)
    return [(*r[:5], [tuple(p) for p in r.proof]) for r in manifest.with_proofs(df).collect()]


def test_proofs_equal_a_plain_tree(spark):
    sizes = {"b": 1, "é": 2, None: 16, "a": 17, "z": 300, "": 3}
    rows = [(k * 7 % 1000, g, digest(str(g), str(k))) for g, n in sizes.items() for k in range(n)]
    rows += [(None, "z", digest("no id")), *[(5, "z", digest("copy"))] * 70]
    assert sorted(proofs(spark, rows), key=str) == sorted(plain_proofs(rows), key=str)
    for few in (rows[:1], rows[1:3], rows[:3]):
        assert sorted(proofs(spark, few), key=str) == sorted(plain_proofs(few), key=str)
    assert proofs(spark, rows[:0]) == []


def test_only_untouched_rows_lead_to_the_root(spark):
    docs = spark.createDataFrame([(k, "en", None if k % 5 == 0 else "é" * k, "x") for k in range(40)], "doc_id long, lang string, text string, root string")
    leaf = lambda text: manifest.leaf_digest(F.col("doc_id"), text)
    altered = F.when(F.col("doc_id") == 7, "e").when(F.col("doc_id") == 5, "").otherwise(F.col("text"))
    leaves = docs.select("doc_id", "lang", leaf(F.col("text")).alias("leaf"), leaf(altered).alias("arrived"))
    got = manifest.with_proofs(leaves).select("*", manifest.folded(F.col("arrived"), F.col("proof")).alias("folded")).collect()
    assert {r.doc_id for r in got if r.folded != r.root} == {5, 7}
    assert {r.leaf for r in got if r.doc_id in (0, 2)} == {digest("1:0-"), digest("1:24:éé")}
