"""Language proportions of each document, by expectation-maximisation.

Labelled texts give each language a distribution over hashed byte n-grams.  A
document is read as a row of short segments, each written in one language; EM
estimates the document's proportions from the segments' likelihoods.  A language
leaves the document's set when the set explains the text nearly as well without
it: by less than PENALTY * log(segments).  The prediction is the language with
the largest remaining proportion, and the score is that proportion.

Null texts and texts without a letter are "und" with score 0, as are all texts
when nothing is labelled; ties go to the first language in alphabetical order.
Texts are read whole, repeated rows get the same result, and other columns are
never read.  A language's counts take a few hundred kilobytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from vaultline.llm import arrow_text
from vaultline.llm.store import read_documents

N_GRAM = 4
BUCKET_BITS = 16
SEGMENT = 64
PENALTY = 2.0
EM_STEPS = 8
UNKNOWN = "und"

_BUCKETS = 1 << BUCKET_BITS
_LETTER = re.compile(r"[^\W\d_]")


def _buckets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The hash bucket of the n-gram that starts at each byte; those cut by a text's end get an own one."""
    folded = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    gram = np.zeros(len(data), np.uint32)
    for i in range(N_GRAM):
        gram[: len(data) - i] |= folded[i:] << np.uint32(8 * i)
    buckets = (gram * np.uint32(2654435761) >> np.uint32(32 - BUCKET_BITS)).astype(np.int32)
    for i in range(1, N_GRAM):
        cut = offsets[1:] - i
        buckets[cut[cut >= offsets[:-1]]] = _BUCKETS
    return buckets


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in arrow_text.pieces(batches):
        data, offsets = arrow_text.byte_view(batch.column(0))
        buckets = _buckets(data, offsets)
        languages, which = np.unique(np.array(batch.column(1).to_pylist(), object), return_inverse=True)
        of_byte = np.repeat(which, np.diff(offsets))
        for i, language in enumerate(languages):
            seen = np.bincount(buckets[of_byte == i], minlength=_BUCKETS + 1)[:_BUCKETS]
            counts[language] = counts.get(language, 0) + seen
    if counts:
        yield pa.record_batch([pa.array(list(counts)), pa.array([x.astype(np.int64).tobytes() for x in counts.values()], pa.binary())], ["lang", "counts"])


def _total(parts: pa.Table) -> pa.Table:
    total = np.zeros(_BUCKETS, np.int64)
    for x in parts["counts"]:
        total += np.frombuffer(x.as_buffer(), np.int64)
    return pa.table({"lang": parts["lang"][:1], "counts": pa.array([total.tobytes()], pa.binary())})


class LanguageModel:
    """Log-likelihoods of n-gram buckets under each language."""

    def __init__(self, counts: dict[str, np.ndarray]):
        self.languages = sorted(counts)
        self.table = np.zeros((_BUCKETS + 1, len(counts)), np.float32)
        for i, language in enumerate(self.languages):
            share = (counts[language] + 0.5) / (counts[language].sum() + 0.5 * _BUCKETS)
            # Each byte lies in N_GRAM n-grams, so each n-gram counts for a part of itself.
            self.table[:_BUCKETS, i] = np.log(share) / N_GRAM

    def proportions(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Proportions of the languages in each text; zero for those outside its set."""
        n_docs, n_langs = len(offsets) - 1, len(self.languages)
        per_doc = -(-np.diff(offsets) // SEGMENT)
        full = np.flatnonzero(per_doc)
        out = np.full((n_docs, n_langs), 1 / max(n_langs, 1))
        if not len(full) or not n_langs:
            return out
        segments = per_doc[full]
        first = np.cumsum(segments) - segments
        doc = np.repeat(np.arange(len(full)), segments)
        begins = offsets[:-1][full][doc] + (np.arange(len(doc)) - first[doc]) * SEGMENT
        buckets = _buckets(data, offsets)
        likely = np.add.reduceat(self.table.take(buckets, axis=0), begins, axis=0)

        def fit(within: np.ndarray, chosen: np.ndarray, lik: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """EM within the given sets: proportions and log-likelihood of each document."""
            shares = within / within.sum(1, keepdims=True)
            top = np.where(within[chosen], lik, -np.inf).max(1, keepdims=True)
            lik = np.where(within[chosen], np.exp(lik - top), 0)
            size = np.bincount(chosen)[:, None]
            for _ in range(EM_STEPS):
                joint = lik * shares[chosen]
                total = joint.sum(1, keepdims=True)
                shares = np.add.reduceat(joint / total, starts, axis=0) / size
            return shares, np.add.reduceat(np.log((lik * shares[chosen]).sum(1) + 1e-300) + top[:, 0], starts)

        within = np.ones((len(full), n_langs), bool)
        shares, fits = fit(within, doc, likely, first)
        active = np.arange(len(full))
        for _ in range(n_langs - 1):
            weakest = np.where(within[active], shares[active], np.inf).argmin(1)
            smaller = within[active].copy()
            smaller[np.arange(len(active)), weakest] = False
            mine = np.isin(doc, active)
            chosen = np.searchsorted(active, doc[mine])
            starts = np.searchsorted(chosen, np.arange(len(active)))
            new, new_fits = fit(smaller, chosen, likely[mine], starts)
            better = fits[active] - new_fits < PENALTY * np.log(segments[active] + 1)
            changed = active[better]
            within[changed], shares[changed], fits[changed] = smaller[better], new[better], new_fits[better]
            active = changed
            if not len(active):
                break
        out[full] = shares
        return out


def learn_languages(docs: DataFrame) -> LanguageModel:
    """A model from all rows of docs (text, lang) that have both."""
    labelled = docs.where("text is not null and lang is not null").select("text", "lang")
    parts = labelled.mapInArrow(_count, "lang string, counts binary").groupBy("lang").applyInArrow(_total, "lang string, counts binary")
    return LanguageModel({r["lang"]: np.frombuffer(r["counts"], np.int64) for r in parts.collect()})


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """docs with lang_pred and lang_score; columns of these names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in arrow_text.pieces(iter([batch])):
                shares = model.proportions(*arrow_text.byte_view(part.column("text")))
                known = np.array([bool(t and _LETTER.search(t)) for t in part.column("text").to_pylist()]) & bool(model.languages)
                best = shares.argmax(1) if model.languages else None
                names = [model.languages[best[i]] if ok else UNKNOWN for i, ok in enumerate(known)]
                scores = np.where(known, shares.max(1, initial=0), 0.0)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names, pa.string()), pa.array(np.minimum(scores, 1.0))], [*part.schema.names, "lang_pred", "lang_score"])

    plain = docs.drop("lang_pred", "lang_score")
    schema = StructType([*plain.schema.fields, StructField("lang_pred", StringType()), StructField("lang_score", DoubleType())])
    return plain.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted languages of all documents; a quarter of the ids is held out of the training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_documents(spark, source_dir)
    model = learn_languages(docs.where(~held_out))
    found = identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
