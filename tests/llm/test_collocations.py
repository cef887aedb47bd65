"""Phrases against plain counting over made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from vaultline.llm import collocations as C


def plain_phrases(docs: list[tuple], least: int, top: int) -> set[tuple]:
    counts, words = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(own)
            for k in (1, 2, 3):
                counts[lang].update(tuple(own[i : i + k]) for i in range(len(own) - k + 1))
    out = set()
    for lang, f in counts.items():
        rows = []
        for p, a in f.items():
            if len(p) == 1 or a < least:
                continue
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            inside = any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a and b >= least for q, b in f.items())
            if not inside:
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        for i, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1):
            out.add((lang, i, phrase.decode(), -a, l, r, words[lang], -score))
    return out


def test_phrases_equal_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(C, "_BATCH_BYTES", 300)
    rng = random.Random(11)
    vocabulary = ["the", "The", "of", "été", "licence", "a", "b c", "İ", "-"]
    marks = [" ", " ", "  ", "\t", ". ", ",", "\n", " ", "\x0b", "?!"]
    docs = [(rng.choice(["en", "fr", None]), "".join(rng.choice(vocabulary) + rng.choice(marks) for _ in range(rng.randrange(40)))) for _ in range(300)]
    docs += [("en", None), ("fr", ""), (None, None), ("en", "under the terms of this licence " * 400), ("de", "x"), *docs[:20]]
    table = spark.createDataFrame([(*d, i, "x") for i, d in enumerate(docs)], "lang string, text string, n long, flow string")
    for least, top in ((3, 50), (1, 10_000)):
        got = C.collocations(table, least, top).collect()
        assert {tuple(r)[:8] for r in got} == plain_phrases(docs, least, top)
    assert C.collocations(table.limit(0)).collect() == []


def test_an_unbranched_passage_is_one_passage(spark):
    licence = "Permission is hereby granted to any person obtaining a copy of this software"
    edges = C.phrase_graph(spark.createDataFrame([("en", licence)] * 12, "lang string, text string"), 10).where("third is not null")
    got = C.with_passages(edges).collect()
    assert {(r["n"], r["passage_words"]) for r in got} == {(12, 13)} and len(got) == 11
