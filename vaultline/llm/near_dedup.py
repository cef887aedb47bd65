"""Near-duplicate documents, by a chosen-path set similarity join.

A document is the set of its word shingles.  Documents with equal sets are one
from the start.  Independent trees then branch the sets by selected minwise
tokens: sets that share the token stay in one node, and a node that is still
large branches again along two further tokens that its path selects, for as long
as that makes less to compare.  All sets of a node are then compared, first by the
share of equal minwise tokens, then by the full sets, where
100 * intersection >= similarity * union decides.

A pair at 80 % similarity shares a tree's first token with a chance of 0.8, and
one of the two tokens at any number of further levels with 0.94, so that it is
missed by all TREES with about 0.00002.  The first comparison by tokens passes
over about 0.0005 of such pairs.

Only links that join parts are returned, not all pairs of a group.  In a large
node of similar sets, blocks dealt anew in each tree are compared first, which
ties most copies together.  Then each set that is still outside the node's largest
part is compared with the whole node, block by block.

Documents without words, null ones included, have an empty set and no links.
With fewer words than a shingle has, the whole text is one shingle.  doc_id must
identify a row; rows without one are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm import arrow_text
from vaultline.llm.components import connected_components
from vaultline.llm.store import read_documents, written

TREES = 8
NODE_SIZE = 64
# Sets on either side when a large node is compared whole.
BLOCK = 256
TOKENS = 48
# Share of equal minwise tokens below the wanted similarity that still leads to a full comparison.
MARGIN = 0.2
# Rows that a task compares at a time, without and with their texts.
LIGHT_ROWS, TEXT_ROWS = 50_000, 1_500
# At most so many buckets of ids are broadcast, whatever the input.
ID_BUCKETS = 1 << 20

_MULTIPLIERS = np.random.default_rng(71).integers(1, 1 << 63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SETS = "doc_id long, n_shingles long, set_a long, set_b long, tokens array<int>"


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of all texts, and the texts' offsets among them."""
    hashes, at = arrow_text.hashed_words(texts)
    n_words = np.diff(at)
    joined = np.zeros(len(hashes), np.uint64)
    for i in range(words):
        # Shorter texts end early; their one shingle takes the words there are.
        joined[: len(hashes) - i] += hashes[i:] * np.uint64(pow(0x9E3779B97F4A7C15, i + 1, 1 << 64))
    for k in np.flatnonzero((n_words > 0) & (n_words < words)):
        own = hashes[at[k] : at[k + 1]]
        joined[at[k]] = sum(int(h) * pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) for i, h in enumerate(own)) + len(own) & (1 << 64) - 1
    joined = arrow_text.mixed(joined)
    counts = np.where(n_words, np.maximum(n_words - words + 1, 1), 0)
    sets = [np.unique(joined[a : a + n]) for a, n in zip(at[:-1], counts)]
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.cumsum([0, *map(len, sets)])


def _set_rows(docs: DataFrame, words: int) -> DataFrame:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow_text.pieces(batches):
            sets, at = shingle_sets(batch.column(1), words)
            some = np.flatnonzero(np.diff(at))
            starts = at[some]
            tokens = np.zeros((batch.num_rows, TOKENS), np.int32)
            sums = np.zeros((2, batch.num_rows), np.uint64)
            if len(some):
                for k, factor in enumerate(_MULTIPLIERS):
                    tokens[some, k] = (np.minimum.reduceat(sets * factor, starts) >> np.uint64(32)).astype(np.uint32).view(np.int32)
                sums[0, some] = np.add.reduceat(sets, starts)
                sums[1, some] = np.add.reduceat(arrow_text.mixed(sets ^ np.uint64(0x5BD1E995)), starts)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * TOKENS), pa.array(tokens.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(at)), *(pa.array(x.view(np.int64)) for x in sums), lists], [x.split()[0] for x in _SETS.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(describe, _SETS)


def _dealt(size: str, into: int, *by: str) -> Column:
    """The block of a row when size rows are dealt at random into blocks of about `into`."""
    return F.pmod(F.xxhash64("doc_id", "node", *map(F.lit, by)), F.ceil(F.col(size) / into))


def _tree_nodes(sets: DataFrame) -> DataFrame:
    """node, doc_id and size: all nodes of all trees whose sets are to be compared, each with two at least."""

    def shared(rows: DataFrame) -> DataFrame:
        sizes = rows.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
        return rows.join(sizes, "node")

    roots = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.xxhash64(t, F.get("tokens", t)))
    first = shared(sets.select("doc_id", F.explode(roots).alias("node")))
    rows = written(first.join(sets.select("doc_id", "tokens"), "doc_id"), "tree-nodes")
    leaves = rows.where(F.col("size") <= NODE_SIZE).select("node", "doc_id", "size")
    # The squared sum of random signs estimates how many pairs of a node agree in a token.
    signs = [F.sum(1 - 2 * F.get("tokens", F.lit(k)).bitwiseAND(1)) for k in range(TREES, TOKENS)]
    agreeing = sum((x.cast("double") * x for x in signs), F.lit(0.0)) / len(signs)
    others = TOKENS - TREES
    pick = F.pmod(F.xxhash64("node"), F.lit(others))
    second = F.pmod(pick + 1 + F.pmod(F.xxhash64("node", F.lit(1)), F.lit(others - 1)), F.lit(others))
    picks = F.array(*((x + TREES).cast("int") for x in (pick, second)))
    while not (large := rows.where(F.col("size") > NODE_SIZE)).isEmpty():
        # Two branches leave twice the agreeing pairs to compare.
        less = F.col("size") - 2 * F.col("agreeing") / F.col("size") > NODE_SIZE
        split = large.groupBy("node", "size").agg(agreeing.alias("agreeing")).select("node", less.alias("split"))
        large = written(large.join(split, "node"), "large-nodes")
        leaves = leaves.union(large.where("not split").select("node", "doc_id", "size"))
        branches = large.where("split").select("doc_id", "tokens", "node", F.explode(picks).alias("pick"))
        rows = shared(branches.select("doc_id", "tokens", F.xxhash64("node", "pick", F.get("tokens", F.col("pick"))).alias("node")))
        rows = written(rows.select("node", "doc_id", "size", "tokens"), "tree-nodes")
        leaves = leaves.union(rows.where(F.col("size") <= NODE_SIZE).select("node", "doc_id", "size"))
    return leaves


def _unsettled_blocks(nodes: DataFrame, parts: DataFrame) -> DataFrame:
    """node and doc_id: blocks in which each set outside its large node's largest part meets the whole node."""
    members = nodes.where(F.col("size") > NODE_SIZE).join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    members = members.withColumn("component", F.coalesce("component", "doc_id"))
    counts = members.groupBy("node", "component").agg(F.count("*").alias("n"))
    largest = counts.groupBy("node").agg(F.max(F.struct("n", "component")).alias("most"), F.sum("n").alias("all"))
    largest = largest.select("node", F.col("most.component").alias("main"), (F.col("all") - F.col("most.n")).alias("outside")).where("outside > 0")
    members = members.join(largest, "node").withColumn("column", _dealt("size", BLOCK))
    members = members.withColumn("row", F.when(F.col("component") != F.col("main"), _dealt("outside", BLOCK, "row")))

    def upto(size: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col(size) / BLOCK) - 1))

    rows = members.where("row is not null").select("node", "doc_id", "row", upto("size").alias("column"))
    columns = members.select("node", "doc_id", F.col("row").alias("own"), "column", upto("outside").alias("row")).where("own is null or own <> row")
    return rows.unionByName(columns.drop("own")).select(F.xxhash64("node", "row", "column").alias("node"), "doc_id")


def _joined(n: int, links: Iterator[tuple[int, int]]) -> np.ndarray:
    part = np.arange(n)
    for a, b in links:
        if part[a] != part[b]:
            part[part == part[b]] = part[a]
    return part


def _alike(nodes: DataFrame, sets: DataFrame, least: float, similarity: int) -> DataFrame:
    """group and doc_id: the sets of each node that many equal minwise tokens tie together."""

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("node", "ascending"), ("doc_id", "ascending")])
        ids, size = rows["doc_id"].to_numpy(), rows["n_shingles"].to_numpy()
        tokens = rows["tokens"].combine_chunks().flatten().to_numpy().reshape(-1, TOKENS)
        begins = [0, *(np.flatnonzero(np.diff(rows["node"].to_numpy())) + 1).tolist()]
        found = {}
        for a, b in zip(begins, [*begins[1:], len(ids)]):
            own, sizes = tokens[a:b], size[a:b]
            alike = (own[:, None] == own[None]).mean(2) >= least
            alike &= 100 * np.minimum(sizes[:, None], sizes) >= similarity * np.maximum(sizes[:, None], sizes)
            part = _joined(b - a, zip(*(x.tolist() for x in np.nonzero(np.triu(alike, 1)))))
            for p in np.unique(part):
                members = tuple(ids[a:b][part == p].tolist())
                if len(members) > 1:
                    found[hash(members)] = members
        groups = [(g, m) for g, members in found.items() for m in members]
        return pa.table({"group": pa.array([g for g, _ in groups], pa.int64()), "doc_id": pa.array([m for _, m in groups], pa.int64())})

    rows = nodes.join(sets.select("doc_id", "n_shingles", "tokens"), "doc_id")
    parts = F.pmod(F.xxhash64("node"), F.lit(max(1, nodes.count() // LIGHT_ROWS)))
    return rows.groupBy(parts.alias("part")).applyInArrow(compare, "group long, doc_id long").distinct()


def _confirmed(groups: DataFrame, docs: DataFrame, words: int, similarity: int) -> DataFrame:
    """a and b: links between full sets that join all similar members of each group."""

    def verify(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("group", "ascending"), ("doc_id", "ascending")])
        ids, group = rows["doc_id"].to_numpy(), rows["group"].to_numpy()
        sets, at = shingle_sets(rows["text"], words)
        links, begin = [], 0
        for end in [*np.flatnonzero(np.diff(group)) + 1, len(ids)]:
            part = np.arange(end - begin)
            own = [sets[at[i] : at[i + 1]] for i in range(begin, end)]
            for i in range(len(own)):
                for j in range(i):
                    if part[i] != part[j]:
                        small, large = sorted((len(own[i]), len(own[j])))
                        if 100 * small < similarity * large:
                            continue
                        both = len(np.intersect1d(own[i], own[j], assume_unique=True))
                        if 100 * both >= similarity * (small + large - both):
                            links.append((ids[begin + j], ids[begin + i]))
                            part[part == part[i]] = part[j]
            begin = end
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    # Most texts belong to no group; those whose id shares no bucket with a member's aren't shuffled.
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BUCKETS))
    needed = F.broadcast(groups.select(bucket.alias("id_bucket")).distinct())
    texts = docs.select("doc_id", "text").join(needed, bucket == F.col("id_bucket"), "left_semi")
    rows = groups.join(texts, "doc_id")
    parts = F.pmod(F.xxhash64("group"), F.lit(max(1, groups.count() // TEXT_ROWS)))
    return rows.groupBy(parts.alias("part")).applyInArrow(verify, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, similarity: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links lead to, for each row of docs."""
    docs = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    sets = written(_set_rows(docs, words), "shingle-sets")
    same = ["n_shingles", "set_a", "set_b"]
    distinct = sets.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    distinct = written(distinct, "distinct-sets")
    own = sets.join(distinct.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    nodes = written(_tree_nodes(own), "tree-leaves")

    def links(among: DataFrame) -> DataFrame:
        groups = written(_alike(among, own, similarity / 100 - MARGIN, similarity), "similar-groups")
        return written(_confirmed(groups, docs, words, similarity), "similar-links")

    found = links(nodes.select(F.xxhash64("node", _dealt("size", NODE_SIZE)).alias("node"), "doc_id"))
    parts = connected_components(found)
    unsettled = written(_unsettled_blocks(nodes, parts), "unsettled-blocks")
    if not unsettled.isEmpty():
        parts = connected_components(found.union(links(unsettled)))
    first = F.coalesce("component", "first_id", "doc_id")
    rows = sets.drop("tokens").join(distinct, same, "left").join(parts, F.col("first_id") == F.col("node"), "left")
    return rows.select("doc_id", "n_shingles", first.alias("component_id"))


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Components of all documents that share four fifths of their four-word shingles."""
    found = near_duplicates(read_documents(spark, source_dir), words=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
