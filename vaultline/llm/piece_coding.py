"""Encode texts into the pieces of a SentencePiece model, and decode them again.

Spaces become marks, and a text is cut into marked words: marks and what follows
them.  The distinct words of many texts are sorted, which lays them out as a
depth-first walk through their trie.  The forward pass of the Viterbi search
keeps one state for each prefix, so a word starts from the states of the prefix
that it shares with the word before it.  A state holds only its last piece; the
pieces of a word are read back from its end, so memory grows with its length.

In a unigram model the state is the best sum of piece scores.  In a BPE model a
step is allowed only between two pieces that merging would leave side by side;
that admits exactly one path, the one that merging by priority gives.
Characters without a piece are coded as bytes.

Null and empty texts have no pieces.  A text of any length is coded whole.
Decoding gives the text back exactly, unless it holds the mark itself (U+2581),
which becomes a space.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from vaultline.llm import arrow_text
from vaultline.llm.store import read_documents

MARK = "▁"
_MARKED = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
_UNKNOWN_PENALTY = 10.0
# Words and pairs of pieces that a Python worker remembers, at about 200 bytes each; it
# starts anew when there are more.  Longer words are rare and are not remembered.
REMEMBERED, REMEMBERED_LENGTH = 300_000, 32


class PieceModel:
    """The pieces of a model file and the search for the best way to join them."""

    def __init__(self, model_file: str | None = None, proto: bytes | None = None):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(proto if proto is not None else open(model_file, "rb").read())
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        spec = model.normalizer_spec
        if spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.add_dummy_prefix:
            raise ValueError("only models that keep texts as they are and mark their start are supported")
        self.merges = model.trainer_spec.model_type == sentencepiece_model_pb2.TrainerSpec.BPE
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        self.scores = [p.score for p in model.pieces]
        self.names = [p.piece for p in model.pieces]
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        if any(MARK in p.lstrip(MARK) for p in self.ids):
            raise ValueError("a piece crosses the start of a word")
        self.coded = {piece: i.to_bytes(4, "little") for piece, i in self.ids.items()}
        # The sizes of the pieces that end with two characters (or are a single one), the largest first.
        ends: dict[str, set[int]] = {}
        for piece in self.ids:
            ends.setdefault(piece[-2:], set()).add(len(piece))
        self.sizes = {end: sorted(ends[end] | {1}, reverse=True) for end in ends}
        self.unknown = min(p.score for p in model.pieces if p.type == kinds.NORMAL) - _UNKNOWN_PENALTY
        plain = [bytes([int(p.piece[1:-1], 16)]) if p.type == kinds.BYTE else p.piece.encode() if p.type == kinds.NORMAL else b"" for p in model.pieces]
        self.plain = pa.array(plain, pa.large_binary())
        self.neighbours: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text after merging neighbours, the best-scored first."""
        parts = list(text)
        while True:
            found = [(-self.scores[self.ids[a + b]], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ids]
            if not found:
                return parts
            i = min(found)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _side_by_side(self, left: str, right: str) -> bool:
        if len(self.neighbours) > REMEMBERED:
            self.neighbours.clear()
        ok = self.neighbours[left, right] = not left or self.merged(left + right) == [left, right]
        return ok

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """The ids of each distinct marked word, as 32-bit numbers."""
        out, before = {}, ""
        # For each prefix of the current word: the best score, the last piece and its ids.
        states: list[tuple[float, str, bytes]] = [(0.0, "", b"")]
        step = self._merged_step if self.merges else self._scored_step
        for word in sorted(words):
            shared = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                shared += 1
            del states[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                states.append(step(word, end, states))
            _, last, ids = states[-1]
            if len(last) < len(word):
                codes, end = [], len(word)
                while end:
                    _, last, ids = states[end]
                    codes.append(ids)
                    end -= len(last)
                ids = b"".join(reversed(codes))
            out[word], before = ids, word
        return out

    def _merged_step(self, word: str, end: int, states: list[tuple[float, str, bytes]]) -> tuple[float, str, bytes]:
        """The only piece that can end here after the pieces before it."""
        for size in self.sizes.get(word[max(0, end - 2) : end], ()):
            if size <= end:
                piece = word[end - size : end]
                code = self.coded.get(piece)
                if code is not None:
                    last = states[end - size][1]
                    ok = self.neighbours.get((last, piece))
                    if ok or ok is None and self._side_by_side(last, piece):
                        return 0.0, piece, code
        return 0.0, word[end - 1], self._single(word[end - 1])

    def _scored_step(self, word: str, end: int, states: list[tuple[float, str, bytes]]) -> tuple[float, str, bytes]:
        score = states[end - 1][0]
        code = self.coded.get(word[end - 1])
        best = (score + (self.unknown if code is None else self.scores[self.ids[word[end - 1]]]), word[end - 1], code or self._single(word[end - 1]))
        for size in self.sizes.get(word[max(0, end - 2) : end], ()):
            if 1 < size <= end:
                piece = word[end - size : end]
                code = self.coded.get(piece)
                if code is not None:
                    score = states[end - size][0] + self.scores[self.ids[piece]]
                    if score > best[0]:
                        best = (score, piece, code)
        return best

    def _single(self, char: str) -> bytes:
        code = self.coded.get(char)
        return np.array([self.bytes[b] for b in char.encode()], np.int32).tobytes() if code is None else code

    def encode(self, texts: list[str | None], known: dict[str, bytes]) -> list[bytes]:
        """The ids of each text; known holds words coded before and takes in new ones."""
        words = [_MARKED.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        distinct = {w for of_text in words for w in of_text}
        if len(known) > REMEMBERED:
            # Words of this batch stay, so frequent ones are seldom coded anew.
            kept = {w: known[w] for w in distinct if w in known}
            known.clear()
            known.update(kept)
        known.update(self.encode_words(list(distinct.difference(known))))
        out = [b"".join(map(known.__getitem__, of_text)) for of_text in words]
        for w in distinct:
            if len(w) > REMEMBERED_LENGTH:
                del known[w]
        return out

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The text of each list; a null list gives an empty one."""
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])
        # Taking all pieces at once lays their bytes out side by side.
        taken = self.plain.take(ids.flatten())
        if not len(taken):
            return [""] * len(ids)
        _, offsets, data = taken.buffers()
        at = np.frombuffer(offsets, np.int64)[ends].tolist()
        joined = data.to_pybytes()
        return [joined[a:b].decode(errors="replace").replace(MARK, " ")[1:] for a, b in zip(at, at[1:])]


@lru_cache(maxsize=2)
def _model(model_file: str) -> tuple[PieceModel, dict[str, bytes]]:
    return PieceModel(model_file), {}


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """docs with piece_ids, the ids of text; a column of this name is replaced."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = _model(model_file)
        for batch in arrow_text.pieces(batches, limit=2 << 20):
            coded = model.encode(batch.column("text").to_pylist(), known)
            offsets = np.cumsum([0, *map(len, coded)], dtype=np.int64) // 4
            ids = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(np.frombuffer(b"".join(coded), np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, "piece_ids"])

    plain = docs.drop("piece_ids")
    return plain.mapInArrow(encode, StructType([*plain.schema.fields, StructField("piece_ids", ArrayType(IntegerType()))]))


def decode_pieces(coded: DataFrame, model_file: str) -> DataFrame:
    """coded with decoded, the text of piece_ids; a column of this name is replaced."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, _ = _model(model_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = model.decode(part.column("piece_ids"))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])

    plain = coded.drop("decoded")
    return plain.mapInArrow(decode, StructType([*plain.schema.fields, StructField("decoded", StringType())]))


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """The piece ids of all documents, and whether decoding them gives the text back."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = encode_pieces(read_documents(spark, source_dir).select("doc_id", "text"), model_file)
    decoded = decode_pieces(coded, model_file)
    return decoded.selectExpr("doc_id", "cast(size(piece_ids) as long) AS n_pieces", "decoded = coalesce(text, '') AS round_trip", "piece_ids")
