"""Remove long passages that an earlier document holds already.

A byte goes if a string of `length` bytes that covers it also starts in a
document with a smaller doc_id.  Strings are judged on the texts as they came.

The strings that start in a text are split into runs: all strings of a run have
the same minimal n-gram, so equal strings of two documents lie in runs that share
it.  Only hashes of runs are shuffled, packed by the n-gram.

* Runs with equal content are settled by their smallest doc_id.
* Runs that share the n-gram but not their whole content are settled string by
  string: their bytes meet, a suffix array puts all suffixes in order, and each
  interval of suffixes with a common prefix of `length` bytes or more is one
  repeat with all its occurrences, whose smallest doc_id stays.
* Where very many such runs share the n-gram, as around a widespread passage, their
  strings are grouped by a 128-bit hash instead, so that no task holds them all.

Texts are shuffled only where a document has strings to compare or to lose.

Null and empty texts have no bytes.  Texts are read whole, and equal strings
never cross documents.  doc_id must identify a row; rows without one keep their
whole text, and no other row loses text because of them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm import arrow_text
from vaultline.llm.store import read_documents, text_bytes, written

N_GRAM = 20
# Text bytes whose runs one task compares.
PART_BYTES = 8 << 20
# An n-gram with more runs to compare string by string is common.
COMMON_RUNS = 10_000
# At most so many buckets of ids are broadcast, whatever the input.
ID_BUCKETS = 1 << 20
_PLACE = np.uint64((1 << 24) - 1)
_RUN = np.dtype([("gram", "<u4"), ("content", "<u8"), ("doc_id", "<i8"), ("start", "<i4"), ("strings", "u1")])
_LEFTOVER = np.dtype([("gram", "<u4"), ("doc_id", "<i8"), ("start", "<i4"), ("strings", "u1")])


def _pack(rows: np.ndarray) -> bytes:
    """Rows column by column, compressed."""
    return zlib.compress(b"".join(np.ascontiguousarray(rows[c]).tobytes() for c in rows.dtype.names), 1)


def _unpack(data: bytes, kind: np.dtype) -> np.ndarray:
    raw = zlib.decompress(data)
    rows, at = np.empty(len(raw) // kind.itemsize, kind), 0
    for c in kind.names:
        rows[c] = np.frombuffer(raw, kind[c], len(rows), at)
        at += kind[c].itemsize * len(rows)
    return rows


def string_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of the strings of `length` bytes: minimal n-gram, content hash, text, first start, number of strings."""
    window = length - N_GRAM + 1
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    sums = arrow_text.rolling_sums(data, False)
    at = np.arange(len(data) - N_GRAM + 1)
    grams = arrow_text.span_hashes(sums, at, at + N_GRAM)
    # The place breaks ties to the left; batches are shorter than 2**24 bytes or hold one text.
    ranked = (grams & ~_PLACE) | (at.astype(np.uint64) & _PLACE)
    n = len(ranked) - window + 1
    padded = np.full(-(-len(ranked) // window) * window, ~np.uint64(0))
    padded[: len(ranked)] = ranked
    ahead = np.minimum.accumulate(padded.reshape(-1, window), 1).ravel()
    behind = np.minimum.accumulate(padded.reshape(-1, window)[:, ::-1], 1)[:, ::-1].ravel()
    least = np.minimum(behind[:n], ahead[window - 1 : window - 1 + n])
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    starts = np.flatnonzero(text[:n] == text[length - 1 : length - 1 + n])
    if not len(starts):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    least, text = least[starts], text[starts]
    first = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (text[1:] != text[:-1])])
    begin, end = starts[first], starts[np.r_[first[1:], len(starts)] - 1]
    where = begin + ((least[first] - begin.astype(np.uint64)) & _PLACE).astype(np.int64)
    return grams[where], arrow_text.span_hashes(sums, begin, end + length), text[first], begin - offsets[text[first]], end - begin + 1


def _runs(docs: DataFrame, length: int, parts: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow_text.pieces(batches):
            gram, content, text, start, strings = string_runs(*arrow_text.byte_view(batch.column(1)), length)
            part = (gram.astype(np.uint64) >> np.uint64(32)) % np.uint64(parts)
            rows = np.empty(len(gram), _RUN)
            rows["gram"], rows["content"], rows["start"], rows["strings"] = gram.astype(np.uint64) & np.uint64(0xFFFFFFFF), content, start, strings
            rows["doc_id"] = batch.column(0).to_numpy()[text]
            order = np.argsort(part, kind="stable")
            cuts = np.flatnonzero(np.diff(part[order])) + 1
            groups = [g for g in np.split(order, cuts) if len(g)]
            yield pa.record_batch([pa.array([int(part[g[0]]) for g in groups], pa.int64()), pa.array([_pack(rows[g]) for g in groups], pa.binary())], ["part", "runs"])

    return docs.select("doc_id", "text").mapInArrow(find, "part long, runs binary")


def _by_document(rows: np.ndarray, kind: str) -> pa.Table:
    """One row for each document in rows, with its rows packed."""
    rows = rows[np.argsort(rows["doc_id"], kind="stable")]
    cuts = np.flatnonzero(np.diff(rows["doc_id"])) + 1
    groups = [g for g in np.split(rows, cuts) if len(g)]
    return pa.table({"kind": [kind] * len(groups), "doc_id": pa.array([int(g["doc_id"][0]) for g in groups], pa.int64()), "rows": pa.array([g.tobytes() for g in groups], pa.binary())}, schema=_SETTLED)


_SETTLED = pa.schema([("kind", pa.string()), ("doc_id", pa.int64()), ("rows", pa.binary())])
_STRETCH = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("end", "<i4")])


def _stretches(doc_id: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    out = np.empty(len(doc_id), _STRETCH)
    out["doc_id"], out["start"], out["end"] = doc_id, start, end
    return out


def _settle(length: int, common_runs: int):
    def settle(group: pa.Table) -> pa.Table:
        """Stretches to remove, and the runs that must be compared string by string."""
        rows = np.concatenate([_unpack(x.as_buffer(), _RUN) for x in group["runs"]])
        rows = rows[np.lexsort((rows["doc_id"], rows["content"], rows["gram"]))]
        new_gram = np.r_[True, rows["gram"][1:] != rows["gram"][:-1]]
        new_content = new_gram | np.r_[True, rows["content"][1:] != rows["content"][:-1]]
        firsts = np.flatnonzero(new_content)
        holder = rows["doc_id"][firsts][np.cumsum(new_content) - 1]
        later = rows["doc_id"] > holder
        gone = rows[later]
        grams = np.flatnonzero(new_gram)
        which = np.cumsum(new_gram) - 1
        least, most = (f.reduceat(holder, grams)[which] for f in (np.minimum, np.maximum))
        open_runs = ~later & (least != most)
        common = np.add.reduceat(open_runs.astype(np.int64), grams)[which][open_runs] > common_runs
        left = rows[open_runs]
        leftover = np.empty(len(left), _LEFTOVER)
        for c in _LEFTOVER.names:
            leftover[c] = left[c]
        return pa.concat_tables([
            _by_document(_stretches(gone["doc_id"], gone["start"], gone["start"] + gone["strings"] + length - 1), "gone"),
            _by_document(leftover[~common], "left"),
            _by_document(leftover[common], "common"),
        ])

    return settle


def repeat_intervals(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes at starts in order, and where each interval with a common prefix of length bytes begins."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    words = np.zeros(len(data), np.uint64)
    for i in range(8):
        words = (words << np.uint64(8)) | padded[i : i + len(data)]
    keys = [words[starts + i] for i in [*range(0, length - 8, 8), length - 8]]
    order = np.lexsort(keys[::-1])
    differs = np.zeros(len(order) - 1, bool)
    for k in keys:
        differs |= k[order][1:] != k[order][:-1]
    return order, np.r_[0, np.flatnonzero(differs) + 1]


def _compare_strings(length: int):
    def compare(group: pa.Table) -> pa.Table:
        runs = np.concatenate([np.frombuffer(x.as_buffer(), _LEFTOVER) for x in group["rows"]])
        data = np.frombuffer(b"".join(zlib.decompress(x.as_buffer()) for x in group["bytes"]), np.uint8)
        sizes = runs["strings"].astype(np.int64)
        begins = np.cumsum(sizes + length - 1) - sizes - length + 1
        run = np.repeat(np.arange(len(runs)), sizes)
        inner = np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        order, intervals = repeat_intervals(data, begins[run] + inner, length)
        doc_id = runs["doc_id"][run]
        holder = np.repeat(np.minimum.reduceat(doc_id[order], intervals), np.diff(np.r_[intervals, len(order)]))
        later = np.zeros(len(order), bool)
        later[order] = doc_id[order] > holder
        # Strings next to each other in a run make one stretch.
        together = later[1:] & later[:-1] & (run[1:] == run[:-1])
        first = np.flatnonzero(later & ~np.r_[False, together])
        last = np.flatnonzero(later & ~np.r_[together, False])
        start = runs["start"][run]
        return _by_document(_stretches(doc_id[first], start[first] + inner[first], start[last] + inner[last] + length), "gone")

    return compare


def _sharing_buckets(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """The docs that may be among ids (left_semi), or the others, which surely aren't (left_anti)."""
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BUCKETS))
    return docs.join(F.broadcast(ids.select(bucket.alias("id_bucket")).distinct()), bucket == F.col("id_bucket"), how)


def _compressed(docs: DataFrame) -> DataFrame:
    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow_text.pieces(batches):
            packed = [zlib.compress((t or "").encode(), 1) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(packed, pa.binary())], ["doc_id", "packed"])

    return docs.select("doc_id", "text").mapInArrow(compress, "doc_id long, packed binary")


def _leftover_strings(docs: DataFrame, left: DataFrame, length: int, parts: int) -> DataFrame:
    """The bytes of the runs in left, packed by part."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                rows, strings = [], []
                for packed, of_doc in zip(batch.column("packed").slice(at, 2000).to_pylist(), batch.column("rows").slice(at, 2000).to_pylist()):
                    text = zlib.decompress(packed)
                    for own in of_doc:
                        own = np.frombuffer(own, _LEFTOVER)
                        rows.append(own)
                        strings += [text[a : a + n + length - 1] for a, n in zip(own["start"].tolist(), own["strings"].tolist())]
                rows = np.concatenate(rows)
                part = rows["gram"] % np.uint32(parts)
                order = np.argsort(part, kind="stable")
                groups = [g for g in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(g)]
                yield pa.record_batch(
                    [pa.array([int(part[g[0]]) for g in groups], pa.int64()), pa.array([rows[g].tobytes() for g in groups], pa.binary()), pa.array([zlib.compress(b"".join(strings[i] for i in g), 1) for g in groups], pa.binary())],
                    ["part", "rows", "bytes"],
                )

    by_doc = left.groupBy("doc_id").agg(F.collect_list("rows").alias("rows"))
    texts = _compressed(_sharing_buckets(docs, left, "left_semi"))
    return texts.join(by_doc, "doc_id").select("packed", "rows").mapInArrow(cut, "part long, rows binary, bytes binary")


def _common_repeats(docs: DataFrame, common: DataFrame, length: int) -> DataFrame:
    """doc_id and rows: the strings of the runs in common that a smaller doc_id holds too."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, packed, of_doc in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "packed", "rows"))):
                text = zlib.decompress(packed)
                runs = np.concatenate([np.frombuffer(own, _LEFTOVER) for own in of_doc])
                starts = [k for a, n in zip(runs["start"].tolist(), runs["strings"].tolist()) for k in range(a, a + n)]
                for i in range(0, len(starts), 10_000):
                    part = starts[i : i + 10_000]
                    yield pa.record_batch([pa.array([doc_id] * len(part), pa.int64()), pa.array(part, pa.int32()), pa.array([text[k : k + length] for k in part], pa.binary())], ["doc_id", "start", "string"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = batch.column("start").to_numpy()
            rows = _stretches(batch.column("doc_id").to_numpy(), start, start + length)
            yield pa.record_batch([batch.column("doc_id"), pa.array([x.tobytes() for x in rows], pa.binary())], ["doc_id", "rows"])

    by_doc = common.groupBy("doc_id").agg(F.collect_list("rows").alias("rows"))
    texts = _compressed(_sharing_buckets(docs, common, "left_semi"))
    strings = texts.join(by_doc, "doc_id").select("doc_id", "packed", "rows").mapInArrow(cut, "doc_id long, start int, string binary")
    strings = written(strings.select("doc_id", "start", F.unhex(F.md5("string")).alias("hash")), "common-strings")
    holders = strings.groupBy("hash").agg(F.min("doc_id").alias("holder"))
    later = strings.join(holders, "hash").where("doc_id > holder").select("doc_id", "start")
    return later.mapInArrow(pack, "doc_id long, rows binary")


def remove_repeated_text(docs: DataFrame, length: int = 50, common_runs: int = COMMON_RUNS) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept, the remaining bytes, for each row of docs (doc_id, text)."""
    docs = docs.select("doc_id", "text")
    known = docs.where(F.col("doc_id").isNotNull())
    parts = text_bytes(docs) // PART_BYTES + 1
    settled = "kind string, doc_id long, rows binary"
    first = written(_runs(known, length, parts).groupBy("part").applyInArrow(_settle(length, common_runs), settled), "text-runs", "kind")
    strings = _leftover_strings(known, first.where("kind = 'left'").select("doc_id", "rows"), length, parts)
    second = written(strings.groupBy("part").applyInArrow(_compare_strings(length), settled), "compared-strings")
    gone = first.where("kind = 'gone'").select("doc_id", "rows").union(second.select("doc_id", "rows"))
    common = first.where("kind = 'common'").select("doc_id", "rows")
    if not common.isEmpty():
        gone = gone.union(written(_common_repeats(known, common, length), "common-repeats"))
    by_doc = gone.groupBy("doc_id").agg(F.collect_list("rows").alias("rows"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                out = []
                part = batch.slice(at, 500)
                for doc_id, packed, rows in zip(*(part.column(c).to_pylist() for c in ("doc_id", "packed", "rows"))):
                    text = zlib.decompress(packed)
                    if not rows:
                        out.append((doc_id, len(text), 0, 0, text))
                        continue
                    cover = np.zeros(len(text) + 1, np.int32)
                    for own in rows:
                        own = np.frombuffer(own, _STRETCH)
                        np.add.at(cover, own["start"], 1)
                        np.add.at(cover, own["end"], -1)
                    removed = np.cumsum(cover[:-1]) > 0
                    spans = int(removed[0]) + int((removed[1:] & ~removed[:-1]).sum())
                    out.append((doc_id, len(text), int(removed.sum()), spans, np.frombuffer(text, np.uint8)[~removed].tobytes()))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), (*[pa.int64()] * 4, pa.binary()))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    losing = _compressed(_sharing_buckets(docs, gone, "left_semi")).join(by_doc, "doc_id", "left")
    whole = _compressed(_sharing_buckets(docs, gone, "left_anti")).withColumn("rows", F.lit(None).cast("array<binary>"))
    return losing.union(whole).mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What remains of all documents without strings of 50 bytes that an earlier one holds."""
    out = remove_repeated_text(read_documents(spark, source_dir))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
