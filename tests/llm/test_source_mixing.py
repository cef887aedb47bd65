"""The source mix against its promises and a plain computation of targets."""

from __future__ import annotations

import random
from collections import defaultdict

from vaultline.llm.source_mixing import document_mix, slot_schedule


def plain_targets(sizes: dict, share: float = 1.5, limit: float = 2.0) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    total, full = share * sum(sizes.values()), set()
    while True:
        left, w = total - sum(limit * sizes[s] for s in full), sum(weights[s] for s in names if s not in full)
        targets = {s: limit * sizes[s] if s in full else left * weights[s] / w for s in names}
        above = {s for s in names if targets[s] > limit * sizes[s]} - full
        if not above:
            return targets
        full |= above


def test_mix_meets_its_targets(spark, scratch):
    rng = random.Random(4)
    # Made-up documents: a hot source, small ones, empty texts and a repeated row.
    docs = [(i, rng.choice(["a", "a", "a", "b", "ccc", "é", None]), " ".join(["w"] * rng.choice([0, 1, 5, 80, 900]))) for i in range(600)]
    docs += [(1000, "tiny", "one\x0btwo three"), (1001, "a", None), (1002, "empty", ""), (1003, "long", "x " * 40_000), docs[0]]
    spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, source string, text string, size int").write.parquet(f"{scratch}/documents.parquet")
    got = document_mix(spark, scratch, block=100).collect()
    assert sorted((r["doc_id"], r["size"]) for r in got) == sorted((i, len((t or "").replace("\x0b", " ").split(" ")) - (t or "").endswith(" ") if t else 0) for i, _, t in docs)
    source = {i: s for i, s, _ in docs}
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in got:
        sizes[source[r["doc_id"]]] += r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        targets[source[r["doc_id"]]] = r["target"]
        assert 0 <= r["taken"] <= 2 * r["size"]
    assert all(r["source_size"] == sizes[source[r["doc_id"]]] for r in got)
    want = plain_targets(sizes)
    assert all(abs(targets[s] - want[s]) < 1e-6 * max(1, want[s]) and abs(taken[s] - want[s]) <= 0.5 for s in want)
    assert sorted(document_mix(spark, scratch, block=100).collect()) == sorted(got)


def test_every_stretch_of_the_schedule_has_the_wanted_shares(spark):
    targets = spark.createDataFrame([(0, 50_000.0), (1, 30_000.0), (2, 19_990.0), (3, 10.0)], "source_id long, target double")
    slots = sorted((r["slot"], r["source_id"], r["turn"]) for r in slot_schedule(targets, 100).collect())
    assert [s for s, *_ in slots][:1000] == list(range(1000))
    for start in range(0, 900, 50):
        part = [source for _, source, _ in slots[start : start + 100]]
        assert abs(part.count(0) - 50) <= 3 and abs(part.count(1) - 30) <= 3
    for source in range(4):
        turns = [turn for _, s, turn in slots if s == source]
        assert turns == list(range(len(turns))) and turns


def test_no_documents(spark, scratch):
    spark.createDataFrame([], "doc_id long, source string, text string").write.parquet(f"{scratch}/documents.parquet")
    assert document_mix(spark, scratch).collect() == []
