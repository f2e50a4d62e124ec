"""Mixing sources to target weights along a tree, such as domain, language, source.

A budget of tokens is handed down the tree: each node splits its share among its children
by their weights.  No leaf can use more than a few epochs of what it has.  What a child
cannot use goes to its siblings, by weight, and only what the whole family cannot use goes
to the parent's siblings.  A leaf then gives whole epochs of its documents, and of one more
epoch, in an order drawn from a seed, the documents that begin within what is left.

Cases: a null level is a node of its own; a null text counts one token, like an empty one;
repeated rows are chosen together in the last epoch; children without a stated weight
share by their tokens; an empty table gives an empty result; other columns are passed on.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from posada.llm.totals import running_total
from posada.session import ensure_checkpoint_dir

MAX_EPOCHS = 4
BROADCAST_LEAVES = 100_000


def count_tokens(text: Column) -> Column:
    """Words of a text, and one for its end."""
    return (F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")) + 1).cast("long")


def _shares(children: DataFrame, parents: list[str]) -> DataFrame:
    """Split each family's ``budget`` by ``weight``, nobody getting more than ``limit``.

    With the children in order of limit per weight, those before some place get their
    limit and the others the same amount per weight; that amount is the largest one found
    at any place where it does not exceed the place's own limit per weight.
    """
    family = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(0))
    ordered = family.orderBy("full_at", "child")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    rest = ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rate = (F.col("budget") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    return (children.withColumn("full_at", F.col("limit") / F.col("weight")).withColumn("rate", rate)
            .withColumn("rate", F.max(F.when(F.col("rate") <= F.col("full_at"), F.col("rate"))).over(family))
            .withColumn("budget", F.when(F.col("rate").isNull(), F.col("limit"))
                        .otherwise(F.least(F.col("rate") * F.col("weight"), "limit")))
            .drop("full_at", "rate"))


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: Mapping[tuple, float], total: float | None,
                 max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The tokens that each leaf should give.

    ``leaves`` has a column per level and ``tokens``.  ``weights`` maps the path of a node
    to its weight among its siblings; one without an entry weighs its tokens' share of the
    family.  ``total`` is the budget; None takes the least one with which the plain
    weights give every leaf one epoch or more.  Adds ``budget``.
    """
    def weight(depth: int) -> Column:
        path = levels[:depth + 1]
        found = F.lit(None).cast("double")
        for node, value in weights.items():
            if len(node) == len(path):
                fits = F.lit(True)
                for column, part in zip(path, node):
                    fits = fits & F.col(column).eqNullSafe(F.lit(part))
                found = F.when(fits, F.lit(float(value))).otherwise(found)
        family = Window.partitionBy(*levels[:depth]) if depth else Window.partitionBy(F.lit(0))
        return F.coalesce(found, F.col("supply") / F.sum("supply").over(family))

    nodes = []
    for depth in range(len(levels)):
        family = Window.partitionBy(*levels[:depth]) if depth else Window.partitionBy(F.lit(0))
        level = (leaves.groupBy(*levels[:depth + 1]).agg(F.sum("tokens").cast("double").alias("supply"))
                 .withColumn("weight", weight(depth))
                 .withColumn("weight", F.col("weight") / F.sum("weight").over(family)))
        nodes.append(level.withColumn("limit", F.col("supply") * max_epochs))
    match = lambda left, right, on: F.expr(" AND ".join(f"{left}.`{c}` <=> {right}.`{c}`" for c in on) or "true")
    if total is None:
        share = nodes[0].select(*levels[:1], F.col("weight").alias("share"))
        for depth in range(1, len(levels)):
            share = (nodes[depth].alias("n").join(share.alias("p"), match("n", "p", levels[:depth]))
                     .select("n.*", F.expr("n.weight * p.share AS share")).select(
                         *levels[:depth + 1], "share", "supply"))
        total = share.agg(F.max(F.col("supply") / F.col("share"))).first()[0] or 0.0
    given = _shares(nodes[0].withColumns({"budget": F.lit(float(total)), "child": F.col(levels[0])}), [])
    for depth in range(1, len(levels)):
        below = (nodes[depth].alias("n").join(given.alias("p"), match("n", "p", levels[:depth]))
                 .select("n.*", "p.budget").withColumn("child", F.col(levels[depth])))
        given = _shares(below, levels[:depth])
    return given.select(*levels, F.col("supply").alias("tokens"), "budget")


def mix(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[tuple, float], total: float | None = None,
        max_epochs: int = MAX_EPOCHS, seed: int = 0, tokens: Column | None = None) -> DataFrame:
    """Choose documents so that the nodes of a tree get tokens by weight.

    ``levels`` names the levels from the root down, each with the expression that gives a
    document's node there.  See ``leaf_budgets`` for ``weights`` and ``total``.  Returns
    the rows of ``docs`` with all their columns, once for each epoch they are chosen in.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    names, path = list(levels), F.struct(*[e.alias(n) for n, e in levels.items()])
    tokens = count_tokens(F.col("text")) if tokens is None else tokens
    draw = F.xxhash64(F.lit(seed), "doc_id", "text")
    light = (docs.select(path.alias("path"), draw.alias("draw"), tokens.alias("tokens"))
             .groupBy("path", "draw").agg(F.sum("tokens").alias("tokens")).select("path.*", "draw", "tokens")
             .checkpoint())
    leaves = light.groupBy(*names).agg(F.sum("tokens").alias("tokens")).checkpoint()
    plan = (leaf_budgets(leaves, names, weights, total, max_epochs)
            .withColumn("epochs", F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int"))
            .withColumn("left", F.col("budget") - F.col("epochs") * F.col("tokens"))
            .select(F.struct(*names).alias("leaf"), "epochs", "left").checkpoint())
    small = plan.count() <= BROADCAST_LEAVES
    near = F.broadcast(plan) if small else plan
    # The order of an epoch depends on its number, so that another budget draws anew.
    epoch_draw = F.xxhash64("epochs", "draw")
    last = (light.select(F.struct(*names).alias("path"), "draw", "tokens")
            .join(near, F.col("path") == F.col("leaf")).where("left >= 1")
            .select("path", epoch_draw.alias("turn"), "tokens", "left"))
    cuts = (running_total(last, "tokens", ["turn"], ["path"]).where(F.col("before") + 1 <= F.col("left"))
            .groupBy(F.col("path").alias("leaf")).agg(F.max("turn").alias("cut")))
    chosen = plan.join(cuts, "leaf", "left").select("leaf", "epochs", "cut")
    chosen = F.broadcast(chosen) if small else chosen
    once_more = F.coalesce((F.xxhash64("epochs", "draw") <= F.col("cut")).cast("int"), F.lit(0))
    return (docs.select(F.struct("*").alias("doc"), path.alias("path"), draw.alias("draw"))
            .join(chosen, F.col("path") == F.col("leaf"))
            .withColumn("times", F.col("epochs") + once_more).where("times > 0")
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("epoch")).select("doc.*"))
