"""Shared beginnings of conversations, as a prefix tree with totals for every subtree.

Conversations that start with the same turns share the computation of these
turns when they are trained on or served together.  A node stands for a distinct
sequence of first turns; its subtree tells how much all conversations below it
save.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.store import written
from vaultline.llm.tree_totals import subtree_totals
from vaultline.operators.running import CHUNK_ROWS, place_chunk, placed_in_order, running_totals

# Conversation ids joined to one text before hashing.
_ID_BLOCK = 4096


def numbered_turns(turns: DataFrame) -> DataFrame:
    """conv_id, position (from 1), role and text of all turns, in the order of turn.

    NULL turns come first, and equal ones go by role, then text.  A NULL role or
    text is empty.  Rows without a conv_id belong to no conversation.
    """
    texts = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.where(F.col("conv_id").isNotNull()).select("conv_id", "turn", *texts)
    placed = placed_in_order(rows, ["conv_id", "turn", "role", "text"], ["conv_id", "role", "text"])
    return running_totals(placed, ["conv_id"], place_chunk(), ["place"], {"position": F.lit(1)}).select("conv_id", "position", "role", "text")


def _node(depth: Column, first: Column, second: Column) -> Column:
    return F.md5(F.concat_ws(":", depth.cast("long"), first.cast("decimal(38,0)"), second.cast("decimal(38,0)")))


def _prefixes(turns: DataFrame) -> DataFrame:
    """conv_id, depth, chars, node and parent for every beginning of every conversation.

    A beginning is told by two sums over its turns, of 64-bit hashes of each turn
    and its position, so the sums run on along a conversation of any length.
    """
    content = F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    light = numbered_turns(turns).select("conv_id", "position", F.char_length("text").cast("long").alias("chars"), content.alias("content"))
    hashes = {f"own_{i}": F.xxhash64(F.lit(i), "position", "content").cast("decimal(20,0)") for i in (1, 2)}
    rows = written(light.withColumns(hashes).drop("content"), "turn-hashes")
    chunk = F.floor(F.col("position") / CHUNK_ROWS)
    rows = running_totals(rows, ["conv_id"], chunk, ["position"], {f"sum_{i}": F.col(f"own_{i}") for i in (1, 2)})
    depth, sums, own = F.col("position"), [F.col("sum_1"), F.col("sum_2")], [F.col("own_1"), F.col("own_2")]
    parent = _node(depth - 1, sums[0] - own[0], sums[1] - own[1])
    return rows.select("conv_id", depth.alias("depth"), "chars", _node(depth, *sums).alias("node"), parent.alias("parent"))


def _id_digests(ends: DataFrame) -> DataFrame:
    """ends_sha256 per node: the hash of its conv_ids in ascending order, joined by commas.

    Ids are joined in blocks all over the cluster.  One task then runs a node's
    blocks through the hash, holding a batch of them at a time.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = state = None
        for batch in batches:
            done = []
            for now, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if now == node:
                    state.update(b",")
                else:
                    if node is not None:
                        done.append((node, state.hexdigest()))
                    node, state = now, hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in done], pa.string()) for i in (0, 1)], ["node", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    block = F.floor(F.col("conv_id") / _ID_BLOCK)
    blocks = ends.groupBy("node", block.alias("block")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids").mapInArrow(digest, "node string, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, down from the root without any.

    turns holds conv_id, turn, role and text, in any order; numbered_turns tells
    how ties and NULLs are taken.  conversations may name more conv_ids, which
    have no turns.  Columns: conv_id, the smallest conversation that starts with
    the sequence; depth, its number of turns; parent_conv_id; n_convs, the
    conversations that start with it; n_children; n_leaves below or at the node;
    saved_tokens, the code points that its subtree need not repeat; ends_sha256,
    the hash of the conversations that end here.  Without any conversation there
    are no rows.
    """
    prefixes = written(_prefixes(turns), "conversation-prefixes")
    lengths = prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", "node"))["node"].alias("node"))
    if conversations is not None:
        ids = conversations.select("conv_id").where(F.col("conv_id").isNotNull()).distinct()
        lengths = ids.join(lengths, "conv_id", "full")
    root = _node(F.lit(0), F.lit(0), F.lit(0))
    ends = written(lengths.select("conv_id", F.coalesce("node", root).alias("node")), "conversation-ends")
    members = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")]
    inner = prefixes.groupBy("node").agg(*members, *(F.min(c).alias(c) for c in ("depth", "parent", "chars")))
    top = ends.agg(*members).where("n_convs > 0").select(root.alias("node"), "*", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("string").alias("parent"), F.lit(0).cast("long").alias("chars"))
    nodes = written(inner.unionByName(top), "conversation-nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes_with = written(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))), "conversation-nodes")
    own = [F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens")]
    totals = subtree_totals(nodes_with.select("node", "parent", *own), ["n_leaves", "saved_tokens"])
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    rows = nodes_with.join(totals, "node").join(_id_digests(ends), "node", "left").join(above, "parent", "left")
    nobody = F.sha2(F.lit(""), 256)
    return rows.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", nobody).alias("ends_sha256")
    )
