"""Pack tokenised documents into as few training sequences as possible.

Only the histogram of piece lengths decides how sequences are filled.  A
configuration is a multiset of lengths that fits one sequence, and the linear
program asks for the fewest configurations that hold all pieces.  Multiplicative
weights price the lengths, lower the more often they are held already; a
knapsack over the prices finds the best configuration around each length.  The
averaged solution is rounded down, and the pieces left over are packed best-fit,
longest first.  The plan's size depends on the number of lengths, not of rows.

A null text is empty and still takes one token, the end mark.  Documents longer
than a sequence are cut into full pieces and a rest.  Repeated rows are packed
as often as they occur.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.llm.store import read_documents, written

CAPACITY = 2048
ROUNDS = 16
# Words whose ids a Python process remembers; it starts anew when there are more.
REMEMBERED_WORDS = 1_500_000
# Words are encoded this many at a time, with this mark between them.
JOINED_WORDS = 50
MARK = "~"
# Rows that are numbered together within a length.
NUMBERED_ROWS = 50_000
Plan = list[tuple[tuple[int, ...], int]]

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=2)
def _tokenizer(tokenizer_file: str) -> tuple[object, dict[str, bytes]]:
    """The tokenizer, and the ids of the words that this Python process has met."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file), {"": b""}


def _word_ids(tokenizer: object, words: list[str]) -> Iterator[tuple[str, bytes]]:
    """Each word with its ids as little-endian 32-bit numbers.

    Encoding many words as one text costs less than one by one.  A group whose
    ids don't hold exactly the marks put between its words is encoded singly.
    """
    mark = tokenizer.encode(MARK, add_special_tokens=False).ids
    groups = [words[i : i + JOINED_WORDS] for i in range(0, len(words), JOINED_WORDS)]
    single = []
    for group, encoded in zip(groups, tokenizer.encode_batch_fast([f" {MARK} ".join(g) for g in groups], add_special_tokens=False)):
        ids = np.array(encoded.ids, "<u4")
        marks = np.flatnonzero(ids == mark[0]).tolist()
        if len(mark) == 1 and len(marks) == len(group) - 1:
            joined = ids.tobytes()
            yield from ((w, joined[4 * i + 4 : 4 * j]) for w, i, j in zip(group, [-1, *marks], [*marks, len(ids)]))
        else:
            single += group
    for word, encoded in zip(single, tokenizer.encode_batch_fast(single, add_special_tokens=False)):
        yield word, np.array(encoded.ids, "<u4").tobytes()


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """The pieces of all texts, as PIECES; ids_crc32 is of the piece's ids as little-endian 32-bit numbers.

    The tokenizer must treat spaces and line feeds as mere separators, so that a
    text's ids are those of its words.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known = _tokenizer(tokenizer_file)
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                texts = [(t or "").replace("\n", " ").split(" ") for t in batch.column(1).slice(at, 200).to_pylist()]
                new = list({w for words in texts for w in words}.difference(known))
                if len(known) + len(new) > REMEMBERED_WORDS:
                    known.clear()
                    known[""] = b""
                    new = [w for w in {w for words in texts for w in words} if w]
                for i in range(0, len(new), 5000):
                    known.update(_word_ids(tokenizer, new[i : i + 5000]))
                rows = []
                for doc_id, words in zip(batch.column(0).slice(at, 200).to_pylist(), texts):
                    ids = b"".join(map(known.__getitem__, words)) + end
                    for k, i in enumerate(range(0, len(ids), 4 * capacity)):
                        piece = ids[i : i + 4 * capacity]
                        rows.append((doc_id, k, i // 4, len(piece) // 4, zlib.crc32(piece)))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def _priced(prices: np.ndarray, lengths: np.ndarray, capacity: int) -> np.ndarray:
    """For each capacity the last length of its most valuable filling; 0 where the last unit stays free."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    upto = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        n = upto[room]
        if n:
            values = best[room - lengths[:n]] + prices[:n]
            i = values.argmax()
            if values[i] > best[room]:
                best[room], last[room] = values[i], lengths[i]
    return last


def _configuration(length: int, last: np.ndarray, capacity: int) -> tuple[int, ...]:
    room, held = capacity - length, [length]
    while room > 0:
        if last[room]:
            held.append(int(last[room]))
            room -= int(last[room])
        else:
            room -= 1
    return tuple(sorted(held, reverse=True))


def solve_configurations(counts: dict[int, int], capacity: int, rounds: int = ROUNDS) -> dict[tuple[int, ...], float]:
    """A fractional solution of the configuration program, by multiplicative weights."""
    lengths = np.array(sorted(counts))
    need = np.array([counts[x] for x in lengths.tolist()], float)
    held, prices = np.zeros(len(lengths)), lengths / capacity
    used: dict[tuple[int, ...], float] = defaultdict(float)
    index = {x: i for i, x in enumerate(lengths.tolist())}
    for t in range(1, rounds + 1):
        last = _priced(prices, lengths, capacity)
        for i, length in enumerate(lengths.tolist()):
            # The configuration around a length is used as far as the length still lacks its share.
            lack = need[i] * t - held[i]
            if lack > 0:
                configuration = _configuration(length, last, capacity)
                amount = lack / configuration.count(length)
                used[configuration] += amount
                for x in configuration:
                    held[index[x]] += amount
        over = held / (need * t) - 1
        prices = lengths / capacity * np.exp(-over / np.sqrt(t))
    return {c: amount / rounds for c, amount in used.items()}


def best_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Longest first, each into the fullest sequence that has room, for whole groups of equal ones at once."""
    free: dict[int, Counter] = defaultdict(Counter)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        for room in sorted(r for r in free if r >= length):
            for configuration in list(free[room]):
                if not left:
                    break
                n = min(left, free[room][configuration])
                free[room][configuration] -= n
                if not free[room][configuration]:
                    del free[room][configuration]
                free[room - length][(*configuration, length)] += n
                left -= n
            if not free[room]:
                del free[room]
            if not left:
                break
        each = capacity // length
        if left >= each:
            free[capacity - each * length][(length,) * each] += left // each
        if left % each:
            free[capacity - left % each * length][(length,) * (left % each)] += 1
    return [(c, n) for group in free.values() for c, n in group.items()]


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> Plan:
    """Configurations and how many sequences follow each, for pieces of the given lengths."""
    full = [((capacity,), counts[capacity])] if counts.get(capacity) else []
    counts = {x: n for x, n in counts.items() if n and x < capacity}
    fractional = sorted(solve_configurations(counts, capacity).items(), key=lambda x: (sum(x[0]), x[1]), reverse=True) if counts else []
    best: Plan | None = None
    for scale in (1.0, 0.9, 0.5, 0.0):
        left, plan = dict(counts), []
        for configuration, amount in fractional:
            members = Counter(configuration)
            n = min(int(amount * scale), *(left[x] // k for x, k in members.items()))
            if n > 0 and sum(configuration) == capacity:
                plan.append((configuration, n))
                for x, k in members.items():
                    left[x] -= n * k
        plan += best_fit({x: n for x, n in left.items() if n}, capacity)
        if best is None or sum(n for _, n in plan) < sum(n for _, n in best):
            best = plan
    return full + best


def _slots(plan: Plan) -> dict[int, np.ndarray]:
    """For each length the runs of its pieces: first number, first sequence, place in the sequence."""
    runs, numbered, sequence = defaultdict(list), Counter(), 0
    for configuration, n in plan:
        place = 0
        for length in configuration:
            runs[length].append((numbered[length], sequence, place))
            numbered[length] += n
            place += length
        sequence += n
    return {x: np.array(r, np.int64).T for x, r in runs.items()}


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """pieces (doc_id, piece, length, ...) with sequence_id and offset added."""
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    parts = max(1, sum(histogram.values()) // NUMBERED_ROWS)
    slots = pieces.sparkSession.sparkContext.broadcast(_slots(packing_plan(histogram, capacity)))
    # Pieces of one length are numbered in parts, so that a common length is no single group.
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    sizes = dealt.groupBy("length", "part").agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.partitionBy("length").orderBy("part")) - F.col("size")
    own = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece"))
    numbered = dealt.withColumn("number", own).join(sizes.select("length", "part", before.alias("before")), ["length", "part"])
    numbered = numbered.select(*pieces.columns, (F.col("number") - 1 + F.col("before")).alias("number"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
            for x in np.unique(length).tolist():
                first, sequences, places = slots.value[x]
                rows = np.flatnonzero(length == x)
                run = np.searchsorted(first, number[rows], "right") - 1
                sequence[rows], offset[rows] = sequences[run] + number[rows] - first[run], places[run]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)], [*batch.schema.names[:-1], "sequence_id", "offset"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInArrow(place, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    return pack_pieces(written(token_pieces(docs, tokenizer_file, capacity), "token-pieces"), capacity)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_documents(spark, source_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
