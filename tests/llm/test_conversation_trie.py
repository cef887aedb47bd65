"""The conversation prefix tree and its subtree totals against plain recursion over small made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from vaultline.llm.conversation_trie import prefix_tree
from vaultline.llm.tree_totals import subtree_totals

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def plain_tree(rows: list[tuple], more_ids: list[int] = ()) -> set[tuple]:
    talks = defaultdict(list, {i: [] for i in more_ids})
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: [x[2:] for x in sorted(t)] for c, t in talks.items()}
    members = defaultdict(list)
    for c, t in talks.items():
        for d in range(len(t) + 1):
            members[tuple(t[:d])].append(c)
    children = defaultdict(list)
    for p in members:
        if p:
            children[p[:-1]].append(p)

    def totals(p: tuple) -> tuple[int, int]:
        below = [totals(c) for c in children[p]]
        own = (len(members[p]) - 1) * len(p[-1][1]) if p else 0
        return sum(x[0] for x in below) or 1, own + sum(x[1] for x in below)

    out = set()
    for p, m in members.items():
        ends = ",".join(str(c) for c in sorted(m) if len(talks[c]) == len(p))
        out.add((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), *totals(p), hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_tree_equals_plain_recursion(spark):
    rng = random.Random(3)
    # Made-up turns: few different ones, so that many conversations share beginnings.
    rows = [(c, rng.choice([None, *range(5)]), rng.choice(["user", None]), rng.choice(["a", "bb", "", None, "été"]), "x") for c in range(60) for _ in range(rng.randrange(1, 7))]
    rows += rows[:9] + [(None, 1, "user", "nobody's", "x"), (-5, 1, "user", "a", "x"), (10**12, 1, None, "long " * 50_000, "x")]
    turns = spark.createDataFrame(rows, SCHEMA)
    assert {tuple(r) for r in prefix_tree(turns).collect()} == plain_tree(rows)
    more = spark.createDataFrame([(i,) for i in (3, 500, 501)], "conv_id long")
    assert {tuple(r) for r in prefix_tree(turns, more).collect()} == plain_tree(rows, [500, 501])


def test_one_conversation_longer_than_a_chunk_of_ids_and_no_conversation(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).collect() == []
    same = spark.range(9000).selectExpr("id as conv_id", "1L as turn", "'user' as role", "'hello' as text")
    got = {r["depth"]: r for r in prefix_tree(same).collect()}
    assert got[1]["saved_tokens"] == 8999 * 5 and got[0]["n_convs"] == 9000
    assert got[1]["ends_sha256"] == hashlib.sha256(",".join(map(str, range(9000))).encode()).hexdigest()


def test_totals_of_chains_stars_and_random_trees(spark):
    rng = random.Random(5)
    parents = {0: None} | {i: i - 1 for i in range(1, 40)} | {i: 7 for i in range(40, 90)} | {i: rng.randrange(i) for i in range(90, 200)} | {200: None}
    want = {i: [i, 1] for i in parents}
    for i in sorted(parents, reverse=True):
        if parents[i] is not None:
            for k in (0, 1):
                want[parents[i]][k] += want[i][k]
    tree = spark.createDataFrame([(str(i), None if p is None else str(p), i, 1) for i, p in parents.items()], "node string, parent string, a long, b long")
    got = {int(r["node"]): [r["a"], r["b"]] for r in subtree_totals(tree, ["a", "b"]).collect()}
    assert got == want
