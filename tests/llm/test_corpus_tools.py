"""Corpus tools against plain versions of what they compute, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import tracemalloc
import zlib
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from vaultline.llm import (
    exact_dedup,
    fuse_filter,
    language_id,
    line_dedup,
    near_dedup,
    packing,
    personal_data,
    piece_coding,
    product_search,
    repeated_text,
)

TOKENIZERS = os.environ["TOKENIZER_DIR"]
WORDS = {"en": "the of and house river stone light over under walk".split(), "de": "der und nicht straße häuser fluß über schön weg licht".split()}


def _text(rng: random.Random, lang: str, n: int) -> str:
    return "".join(rng.choice(WORDS[lang]) + rng.choice([" ", " ", " ", "\n", ".\n"]) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple[int, str | None, str | None]]:
    """Invented texts with exact and near copies, shared lines, a null, an empty and a long text."""
    rng = random.Random(11)
    out = [(i, _text(rng, lang, rng.randint(1, 150)), lang) for i, lang in enumerate(["en", "de"] * 40)]
    line = "A line that many of these invented texts share"
    out += [(100 + i, f"{_text(rng, 'en', 30)}\n  {line.upper() if i % 2 else line} \n{_text(rng, 'en', 5)}", "en") for i in range(6)]
    for i in range(12):
        words = out[4][1].split(" ")
        words[rng.randrange(len(words))] = f"changed{i}"
        out.append((200 + i, " ".join(words), "en"))
    out += [(300, out[0][1], "en"), (301, out[0][1], None), (400, None, "en"), (401, "", None), (402, "\n \n", "de"), (403, "42", "en"), (404, _text(rng, "de", 9000), "de")]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")


def _duck(name: str, table, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.register("arrow_rows", table)
    con.execute(f"CREATE TABLE {name} AS SELECT * FROM arrow_rows")
    return sorted(con.execute(sql).fetchall())


# Invented identifiers, plain and disguised.
@pytest.mark.parametrize(
    ("text", "plain", "hidden"),
    [
        (None, [], []),
        ("write to a.b@mail.example.com now", [("email", "a.b@mail.example.com")], []),
        ("host 10.0.0.256 or 10.0.0.25", [("ip", "10.0.0.25")], []),
        ("card 4111 1111 1111 1111, not 4111 1111 1111 1112", [("card", "4111 1111 1111 1111")], []),
        ("call +1 (555) 010-9999 today", [("phone", "+1 (555) 010-9999")], []),
        ("é jo (at) example (dot) com ok", [], [("email", "jo (at) example (dot) com")]),
        ("jo at example dot com", [], [("email", "jo at example dot com")]),
        ("jо@ехample.com", [("email", "о@ехample.com")][:0], [("email", "jо@ехample.com")]),
        ("plus one five five five zero one zero nine nine nine nine.", [], [("phone", "plus one five five five zero one zero nine nine nine nine")]),
        ("one nine two dot one six eight dot one dot five", [], [("ip", "one nine two dot one six eight dot one dot five")]),
        ("call plus 49 170 1234567 now", [], [("phone", "plus 49 170 1234567")]),
        ("card 4 one 1 one 1 one 1 one 1 one 1 one 1 one 1 one", [], [("card", "4 one 1 one 1 one 1 one 1 one 1 one 1 one 1 one")]),
        ("jo at example dot\ncom", [], [("email", "jo at example dot\ncom")]),
        ("jo at example\tdot\tcom", [], [("email", "jo at example\tdot\tcom")]),
        ("we met at noon; the dot was red, one or two of them", [], []),
    ],
)
def test_identifiers(text, plain, hidden):
    found = personal_data.identifiers(text)
    assert [[(k, text[a:b]) for k, a, b in spans] for spans in found] == [plain, hidden]


# Invented identifiers of which the plain patterns find only a part.
@pytest.mark.parametrize(
    ("text", "whole"),
    [
        ("to jоhn@example.com now", "to [EMAIL] now"),
        ("to first [dot] last@example.com now", "to [EMAIL] now"),
        ("to jo@example.co [dot] uk now", "to [EMAIL] now"),
        ("host 10.0.0.1２ up", "host [IP] up"),
    ],
)
def test_partly_disguised_identifiers_are_masked_whole(text, whole):
    assert personal_data.masked(text) == whole


def test_masking_keeps_rows_and_columns(spark):
    df = spark.createDataFrame([(1, "to x@y.example.com", "x"), (1, "to x@y.example.com", "x"), (2, None, None)], "doc_id long, text string, spans string")
    assert sorted(map(tuple, personal_data.redact_personal_data(df).collect()), key=str) == [(1, "to [EMAIL]", "x"), (1, "to [EMAIL]", "x"), (2, None, None)]


def test_largest_products(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, (rng.normal(size=8) * rng.choice([0.1, 1, 5])).tolist()) for i in range(600)]
    vectors += [(700 + i, vectors[100][1]) for i in range(30)]
    vectors += [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (1000, [0.0] * 8)]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    got = sorted(map(tuple, product_search.largest_products(df, "vec_id % 100 = 0").collect()))
    assert got == _duck("embeddings", df.toArrow(), product_search.LARGEST_PRODUCTS_SQL)


def test_packing_places_every_piece(docs, rows, empty):
    from tokenizers import Tokenizer

    file = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    got = packing.pack_documents(docs, file, capacity=256).toPandas()
    for i, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = got[got.doc_id == i].sort_values("piece")
        assert own.start.tolist() == list(range(0, len(ids), 256))
        assert own.ids_crc32.tolist() == [zlib.crc32(np.array(ids[a : a + 256], "<u4").tobytes()) for a in own.start]
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]
        assert sequence.length.sum() <= 256
    room: list[int] = []
    for length in sorted(got.length, reverse=True):
        fitting = [i for i, r in enumerate(room) if r >= length]
        if fitting:
            room[min(fitting, key=room.__getitem__)] -= length
        else:
            room.append(256 - length)
    assert got.sequence_id.nunique() <= len(room)
    assert packing.pack_documents(empty, file).count() == 0


def test_language_of_held_out_texts(docs, rows, empty):
    model = language_id.learn_languages(docs.where("doc_id % 4 > 0"))
    got = {r["doc_id"]: r for r in language_id.identify_language(docs, model).collect()}
    known = [i for i, t, lang in rows if i % 4 == 0 and lang and t and any(c.isalpha() for c in t)]
    assert sum(got[i]["lang_pred"] == got[i]["lang"] for i in known) >= 0.95 * len(known)
    assert all(got[i]["lang_pred"] == "und" and got[i]["lang_score"] == 0 for i in (400, 401, 402, 403))
    mixed = language_id.identify_language(docs.limit(1).selectExpr("1L AS doc_id", f"repeat('{' '.join(WORDS['en'])} ', 30) || repeat('{' '.join(WORDS['de'])} ', 10) AS text"), model).first()
    assert mixed["lang_pred"] == "en" and 0.6 < mixed["lang_score"] < 0.9
    none = language_id.learn_languages(empty)
    assert {r["lang_pred"] for r in language_id.identify_language(docs, none).collect()} == {"und"}


def test_shared_lines(docs, empty):
    out = line_dedup.drop_shared_lines(docs).collect()
    got = sorted((r["doc_id"], r["n_lines"], r["n_dropped"], hashlib.sha256(r["text"].encode()).hexdigest()) for r in out)
    assert got == _duck("documents", docs.toArrow(), line_dedup.SHARED_LINES_SQL)
    assert sum(x[2] for x in got) > 4
    assert line_dedup.drop_shared_lines(empty).count() == 0


def test_pieces_match_the_library_and_decode(docs, rows):
    from sentencepiece import SentencePieceProcessor

    file = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=file)
    out = piece_coding.decode_pieces(piece_coding.encode_pieces(docs, file), file).collect()
    assert len(out) == len(rows)
    assert all(r["piece_ids"] == library.encode(r["text"] or "") and r["decoded"] == (r["text"] or "") for r in out)
    odd = ["a  b", " 中文\t😀", "aaaa aaa", "\n\n", "x" * 300]
    model = piece_coding.PieceModel(file)
    assert [np.frombuffer(x, np.int32).tolist() for x in model.encode(odd, {})] == [library.encode(t) for t in odd]


def test_memory_for_a_long_word_grows_with_its_length():
    from sentencepiece import SentencePieceProcessor

    file = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    text = "".join(random.Random(2).choices("abcdefgh\n中文", k=15_000))
    model = piece_coding.PieceModel(file)
    tracemalloc.start()
    coded = model.encode([text], {})[0]
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.frombuffer(coded, np.int32).tolist() == SentencePieceProcessor(model_file=file).encode(text)
    assert most < 50 << 20


def test_exact_duplicates(docs, empty):
    for old in ("doc_id < 150", "true", "false"):
        got = sorted(map(tuple, exact_dedup.duplicate_groups(docs, old).collect()))
        assert got == _duck("documents", docs.toArrow(), exact_dedup.EXACT_DUPLICATES_SQL)
    assert exact_dedup.duplicate_groups(empty, "true").count() == 0


@pytest.mark.parametrize("n", [0, 1, 3, 50, 5000])
def test_fuse_filter_never_misses(n):
    keys = np.random.default_rng(n).integers(0, 1 << 63, n).astype(np.uint64)
    data = fuse_filter.build(keys)
    assert fuse_filter.may_contain(data, keys).all()
    others = np.random.default_rng(n + 1).integers(0, 1 << 63, 20_000).astype(np.uint64)
    assert fuse_filter.may_contain(data, others).mean() < 0.02


@pytest.mark.parametrize("common_runs", [repeated_text.COMMON_RUNS, 2])
def test_repeated_text(docs, rows, empty, common_runs):
    found = repeated_text.remove_repeated_text(docs, common_runs=common_runs)
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found.collect()}
    seen: set[bytes] = set()
    for i, text, _ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        strings = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = np.zeros(len(data) + 1, bool)
        for k, s in enumerate(strings):
            if s in seen:
                gone[k : k + 50] = True
        seen.update(strings)
        spans = int((gone[1:] < gone[:-1]).sum())
        assert got[i] == (len(data), int(gone.sum()), spans, bytes(b for b, g in zip(data, gone) if not g))
    assert repeated_text.remove_repeated_text(empty).count() == 0


def test_near_duplicates(docs, rows, empty):
    sets = {}
    for i, text, _ in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    part = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((part[i], part[j]))
                part = {k: a if p == b else p for k, p in part.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_dedup.near_duplicates(docs, words=4).collect()}
    groups = defaultdict(set)
    for i, p in part.items():
        groups[p].add(i)
    assert max(map(len, groups.values())) > 8
    assert got == {i: (len(sets[i]), min(groups[part[i]])) for i in sets}
    assert near_dedup.near_duplicates(empty).count() == 0


def test_near_duplicates_of_one_original(spark):
    """Made-up versions that are each 85 % similar to the original, but only 72 % to each other."""
    original = [f"word{i}" for i in range(200)]
    texts = [(0, " ".join(original))]
    for i in range(1, 501):
        words = list(original)
        for k in random.Random(i).sample(range(5, 195, 5), 4):
            words[k] = f"changed{i}"
        texts.append((i, " ".join(words)))
    got = near_dedup.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), words=4)
    assert {r["component_id"] for r in got.collect()} == {0}


def test_pipeline_keeps_clean_documents(spark, docs, scratch):
    import corpus_pipeline

    docs.write.parquet(f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    kept = {r[0] for r in packed.select("doc_id").distinct().collect()}
    assert {i for i in range(80)} <= kept
    # Texts without letters go. Of the three copies, 301 keeps the lines that all three share, so it stays.
    assert not kept & {400, 401, 402, 403}
    assert 301 in kept
