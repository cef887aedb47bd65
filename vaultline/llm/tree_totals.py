"""Sums over all subtrees of a forest, by parallel tree contraction.

Each round rakes all leaves into their parents and then takes about a quarter of
the inner nodes out of every unary chain, whose single child moves up to the
node above.  A long chain therefore needs a number of rounds that grows with the
logarithm of its length.  Afterwards the nodes taken out get their sums back, in
reverse order: their own share and the sum of the child they had.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.store import written


def _with_children(tree: DataFrame) -> DataFrame:
    """tree with n_children, and the child where there is a single one."""
    children = tree.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("node"))
    children = children.agg(F.count("*").alias("n_children"), F.min("node").alias("child"))
    return tree.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))


def _merged(rows: Sequence[DataFrame], values: Sequence[str]) -> DataFrame:
    """One row per node: shares added up, and the last parent that was given to it."""
    together = reduce(DataFrame.unionByName, rows)
    sums = [F.sum(v).alias(v) for v in values]
    return together.groupBy("node").agg(F.max(F.struct("moved", "parent"))["parent"].alias("parent"), *sums)


def subtree_totals(tree: DataFrame, values: Sequence[str]) -> DataFrame:
    """node and, for each column of `values`, its sum over the node's subtree, the node included.

    tree holds each node once, with its parent (NULL at a root), and no cycles.
    """

    def share(node: Column, parent: Column, moved: int, own: bool) -> list[Column]:
        return [node.alias("node"), parent.alias("parent"), F.lit(moved).alias("moved"), *((F.col(v) if own else F.lit(0).cast("long")).alias(v) for v in values)]

    def heads(name: str, turn: int) -> Column:
        return F.xxhash64(name, F.lit(turn)).bitwiseAND(1) == 1

    node, parent, nowhere = F.col("node"), F.col("parent"), F.lit(None).cast(tree.schema["node"].dataType)
    raked, taken_out = [], []
    while True:
        state = written(_with_children(tree), "contracted-tree")
        leaves, rest = state.where("n_children = 0"), state.where("n_children > 0")
        raked.append(leaves.select("node", *values))
        if rest.isEmpty():
            break
        up = leaves.where(parent.isNotNull()).select(*share(parent, nowhere, -1, True))
        tree = _merged([rest.select(*share(node, parent, 0, True)), up], values)
        state = written(_with_children(tree), "contracted-tree")
        # Neighbours in a chain never go together: one needs heads, its child tails.
        goes = (F.col("n_children") == 1) & parent.isNotNull() & heads("node", len(raked)) & ~heads("child", len(raked))
        out = state.where(goes)
        taken_out.append(out.select("node", "child", *values))
        tree = _merged(
            [
                state.where(~goes).select(*share(node, parent, 0, True)),
                out.select(*share(parent, nowhere, -1, True)),
                out.select(*share(F.col("child"), parent, 1, False)),
            ],
            values,
        )
    totals = reduce(DataFrame.unionByName, raked)
    for out in reversed(taken_out):
        below = totals.select(F.col("node").alias("child"), *(F.col(v).alias(f"below_{v}") for v in values))
        own = out.join(below, "child").select("node", *((F.col(v) + F.col(f"below_{v}")).alias(v) for v in values))
        totals = totals.unionByName(written(own, "subtree-totals"))
    return totals
