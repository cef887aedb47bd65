"""Odd ids, clashing column names and very long runs in the corpus tools; all rows are made up."""

from __future__ import annotations

import time

from vaultline.llm.line_dedup import drop_shared_lines
from vaultline.llm.personal_data import identifiers, personal_data_spans
from vaultline.llm.product_search import largest_products
from vaultline.llm.repeated_text import remove_repeated_text


def test_ids_beside_a_missing_one_stay_exact(spark):
    docs = spark.createDataFrame([(9007199254740993, "mail a@b.org"), (None, None), (-1, "")], "doc_id long, text string").coalesce(1)
    got = {r["doc_id"]: (r["n_email"], r["spans"]) for r in personal_data_spans(docs).collect()}
    assert got == {9007199254740993: (1, "email:5:12"), None: (0, ""), -1: (0, "")}


def test_long_runs_and_many_identifiers_take_linear_time():
    start = time.process_time()
    plain, hidden = identifiers("me [at] example.com" + " " * 1_000_000 + "x")
    assert (plain, hidden) == ([], [("email", 0, 19)])
    plain, hidden = identifiers("a@b.cc c [at] d.ee " * 8000)
    assert len(plain) == len(hidden) == 8000
    assert time.process_time() - start < 10


def test_lines_keep_columns_of_any_name(spark):
    shared = "a line that many documents share"
    names = ["all_lines", "dropped_positions", "dropped_doc_id", "lines_", "positions", "pos", "line", "a", "b", "docs", "keeper"]
    docs = spark.createDataFrame([(i, f"{shared}\nown {i}", *names) for i in range(4)], ", ".join(["doc_id long, text string", *(f"{n} string" for n in names)]))
    got = {r["doc_id"]: r for r in drop_shared_lines(docs).collect()}
    assert [got[i]["text"] for i in range(4)] == ["own 0", "own 1", "own 2", f"{shared}\nown 3"]
    assert all(r[n] == n for r in got.values() for n in names)


def test_repeated_text_keeps_rows_without_an_id_whole(spark):
    passage = "the same long passage stands in several of these made-up documents " * 2
    docs = spark.createDataFrame([(1, passage), (2, "x" + passage), (None, passage), (None, None)], "doc_id long, text string")
    found = sorted(((r["doc_id"], r["n_bytes"], r["n_removed"]) for r in remove_repeated_text(docs).collect()), key=str)
    size = len(passage)
    assert found == [(1, size, 0), (2, size + 1, size), (None, 0, 0), (None, size, 0)]


def test_a_repeated_query_vector_asks_once(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0])] + [(i, [i / 128, 1.0]) for i in range(1, 30)] + [(29, [29 / 128, 1.0])]
    found = largest_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id = 0", k=4, scale=128).collect()
    assert sorted((r["rank"], r["vec_id"], r["score"]) for r in found) == [(1, 29, 3712), (2, 29, 3712), (3, 28, 3584), (4, 27, 3456)]
    none = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert largest_products(none, "vec_id = 0").count() == 0
