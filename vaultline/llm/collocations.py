"""Frequent phrases of two and three words, from a weighted de Bruijn graph of all texts.

Nodes are pairs of neighbouring words and edges are triples, each joining the two
pairs that overlap in it.  Only triples are counted in the texts.  A pair occurs as
often as the triples that leave its node and the pieces that end in it together, and
a word as often as the pairs that begin with it and the pieces that end in it.
Unbranched chains of frequent edges are joined to passages, which tell a fixed
passage, such as a licence line, from a phrase that occurs in many surroundings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.llm import arrow_text
from vaultline.llm.components import connected_components
from vaultline.llm.store import read_documents, written

# Text bytes whose triples are counted together before they are shuffled.
_BATCH_BYTES = 8 << 20
_NODE = ["lang", "first", "second"]

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?\n\x0b\x0c\r"]] = True
# Lower-case letters, and spaces for all that separates words.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[_BREAK | arrow_text.SPACE] = 32


def _parts(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts in parts of about _BATCH_BYTES, long ones cut where a piece ends."""
    if len(data) <= _BATCH_BYTES:
        yield data, offsets
        return
    ends = np.unique(np.concatenate([np.flatnonzero(_BREAK[data]), offsets]))
    at = 0
    while at < len(data):
        end = int(ends[np.searchsorted(ends, at + _BATCH_BYTES, "right") - 1])
        if end <= at:
            end = int(ends[np.searchsorted(ends, at, "right")])
        yield data[at:end], np.clip(offsets, at, end) - at
        at = end


def _counted(data: np.ndarray, offsets: np.ndarray) -> pa.Table:
    """phrase and n: each word with the two after it, as far as its piece goes, joined by spaces."""
    plain = _PLAIN[data]
    starts, ends, _ = arrow_text.words(plain, offsets)
    cuts = np.zeros(len(data) + 1, np.int64)
    cuts[:-1] = _BREAK[data]
    cuts[np.unique(offsets)] += 1
    piece = np.cumsum(cuts)[starts]
    places = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(ends - starts, out=places[1:])
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(places), pa.py_buffer(plain[plain != 32])).dictionary_encode()
    by_name = pc.sort_indices(words.dictionary)
    ranks = np.empty(len(by_name), np.int32)
    ranks[by_name.to_numpy()] = np.arange(len(by_name), dtype=np.int32)
    codes = ranks[words.indices.to_numpy()]
    columns = [codes]
    for step in (1, 2):
        after = np.full(len(codes), -1, np.int32)
        same = piece[step:] == piece[:-step]
        after[:-step][same] = codes[step:][same]
        columns.append(after)
    names = ["first", "second", "third"]
    counts = pa.table(columns, names).group_by(names, use_threads=False).aggregate([([], "count_all")])
    # Phrases in alphabetical order share their beginnings and so take less space in the shuffle.
    counts = counts.sort_by([(k, "ascending") for k in names]).combine_chunks()
    dictionary = words.dictionary.take(by_name)
    taken = [dictionary.take(pa.array(c := counts[k].to_numpy(), mask=c < 0)) for k in names]
    return pa.table([pc.binary_join_element_wise(*taken, " ", null_handling="skip"), counts["count_all"]], ["phrase", "n"])


def _triples(docs: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow_text.pieces(batches, limit=_BATCH_BYTES):
            langs = batch.column("lang").dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                own = batch.filter(pa.array(langs.indices.to_numpy() == code)) if len(langs.dictionary) > 1 else batch
                for data, offsets in _parts(*arrow_text.byte_view(own.column("text"))):
                    rows = _counted(data, offsets)
                    names = pa.DictionaryArray.from_arrays(np.zeros(len(rows), np.int32), [lang]).cast(pa.string())
                    yield from rows.add_column(0, "lang", names).to_batches(max_chunksize=100_000)

    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(count, "lang string, phrase string, n long")


def phrase_graph(docs: DataFrame, least: int) -> DataFrame:
    """lang, first, second, third and n: all word occurrences, told apart as far as they are frequent.

    Triples that occur `least` times have rows of their own.  The other occurrences
    of a pair share a row without a third word if the pair is frequent, and else
    count for their first word alone.  So every word, every frequent pair and every
    frequent triple has its exact count in the sum of its rows.
    """
    # Dealt by node, so that one shuffle serves edges and nodes; equal triples were added up before it.
    node = F.substring_index("phrase", " ", 2)
    edges = _triples(docs).repartition("lang", node).withColumn("node", node).groupBy("lang", "node", "phrase").agg(F.sum("n").alias("n"))
    flow = edges.withColumn("flow", F.sum("n").over(Window.partitionBy("lang", "node")))
    known = F.when(F.col("n") >= least, F.col("phrase")).when(F.col("flow") >= least, F.col("node")).otherwise(F.substring_index("phrase", " ", 1))
    counts = flow.select("lang", known.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    words = F.split("phrase", " ")
    return written(counts.select("lang", *(F.get(words, F.lit(i)).alias(k) for i, k in enumerate(("first", "second", "third"))), "n"), "phrase-graph")


def with_passages(edges: DataFrame) -> DataFrame:
    """edges (lang, first, second, third, n) with passage_words: the words of the unbranched passage each lies in.

    Two edges belong to one passage if no other edge enters or leaves the node between them.
    """
    name = F.concat_ws(" ", "lang", "first", "second", "third")
    edges = written(edges.withColumn("edge", name), "phrase-edges")
    one = (F.count("*").alias("edges"), F.min("edge").alias("edge"))
    leaving = edges.groupBy(*_NODE).agg(*one).where("edges = 1").select(*_NODE, F.col("edge").alias("b"))
    entering = edges.groupBy("lang", F.col("second").alias("first"), F.col("third").alias("second")).agg(*one).where("edges = 1")
    links = entering.select(*_NODE, F.col("edge").alias("a")).join(leaving, _NODE).select("a", "b")
    passages = edges.join(connected_components(links).withColumnRenamed("node", "edge"), "edge", "left")
    passages = passages.withColumn("component", F.coalesce("component", "edge"))
    lengths = passages.groupBy("component").agg((F.count("*") + 2).alias("passage_words"))
    return passages.join(lengths, "component").drop("component", "edge")


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, absorbed: int = 50) -> DataFrame:
    """The `top` phrases of each language that hold together best.

    docs holds lang (NULL: und) and text (NULL: empty).  A phrase of two or three
    words counts if it occurs `least` times, a times in all.  Its score is the
    smallest floor(1000000 * a * a / (l * r)) over the ways to cut it in two parts that occur
    l and r times.  Phrases inside a longer one that occurs at least `absorbed`
    percent as often are left out.  n is the number of words in the language, and
    passage_words the length of the longest unbranched passage that the phrase
    lies in (2 where no frequent triple holds it).
    """
    graph = phrase_graph(docs, least)
    counts = graph.groupBy("lang", "first").agg(F.sum("n").alias("n"))
    words = written(counts.where(F.col("n") >= least), "frequent-words")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("n"))
    pairs = written(graph.where("second is not null").groupBy(*_NODE).agg(F.sum("n").alias("a")), "frequent-pairs")
    triples = written(with_passages(graph.where("third is not null")), "frequent-triples")

    def count_of(word: str, name: str) -> tuple[DataFrame, list[str]]:
        return words.select("lang", F.col("first").alias(word), F.col("n").alias(name)), ["lang", word]

    def score(left: str, right: str) -> Column:
        # At most a million, as a phrase is no more frequent than its parts.
        a, parts = F.col("a").cast("decimal(19,0)"), F.col(left).cast("decimal(19,0)") * F.col(right).cast("decimal(19,0)")
        return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), parts).cast("long")

    holders = [
        triples.select("lang", F.col(x).alias("first"), F.col(y).alias("second"), F.col("n").alias("longest"), "passage_words")
        for x, y in (("first", "second"), ("second", "third"))
    ]
    holders = holders[0].unionByName(holders[1]).groupBy(*_NODE).agg(F.max("longest").alias("longest"), F.max("passage_words").alias("passage_words"))
    two = pairs.join(holders, _NODE, "left").where(F.coalesce(100 * F.col("longest") < absorbed * F.col("a"), F.lit(True)))
    two = two.join(*count_of("first", "l")).join(*count_of("second", "r")).withColumn("score", score("l", "r"))
    two = two.select("lang", F.concat_ws(" ", "first", "second").alias("phrase"), "a", "l", "r", "score", F.coalesce("passage_words", F.lit(2).cast("long")).alias("passage_words"))

    three = triples.withColumnRenamed("n", "a").join(*count_of("first", "l1")).join(*count_of("third", "r2"))
    three = three.join(pairs.withColumnRenamed("a", "l2"), _NODE)
    three = three.join(pairs.select("lang", F.col("first").alias("second"), F.col("second").alias("third"), F.col("a").alias("r1")), ["lang", "second", "third"])
    cuts = [F.struct(score(f"l{k}", f"r{k}").alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in (1, 2)]
    three = three.withColumn("cut", F.least(*cuts))
    three = three.select("lang", F.concat_ws(" ", "first", "second", "third").alias("phrase"), "a", "cut.l", "cut.r", "cut.score", "passage_words")

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = two.unionByName(three).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score", "passage_words")


def document_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    return collocations(read_documents(spark, source_dir))
