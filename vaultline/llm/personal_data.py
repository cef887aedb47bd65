"""Find e-mail addresses, IP addresses, card numbers and phone numbers, also in disguise.

Plain identifiers are found by their patterns.  Then small transducers rewrite a
text that holds a disguise: letters and digits of other scripts that look like
Latin ones, characters of no width, spelled digits, and words or brackets that
stand for "@" and ".".  Every rewritten piece remembers the source characters it
came from, so identifiers found in the rewritten text are reported, and can be
masked, at their place in the source.

Offsets count code points, ends exclusive.  Null and empty texts hold nothing.
Texts are read whole, in time that grows with their length.  Repeated rows give
repeated results; extra columns pass through redact_personal_data unchanged.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.store import read_documents

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")


def _emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield "email", start, free
        at = text.find("@", free)


def passes_luhn(digits: str) -> bool:
    doubled = sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def plain_identifiers(text: str) -> list[Span]:
    """Spans of undisguised identifiers, by kind and start."""
    found = list(_emails(text))
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = _NO_DIGIT.sub("", m[0])
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_NO_DIGIT.sub("", m[0])) <= 15]
    return found


# Letters of other scripts that are drawn like Latin ones.
_LOOKALIKES = dict(zip("АВЕКМНОРСТХаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧονρ∙․", "ABEKMHOPCTXaeopcyxijsdqwABEZHIKMNOPTYXovp.."))


class _PlainCharacters(dict):
    """One character for another: look-alikes, full-width forms, and digits of any script."""

    def __missing__(self, code: int) -> int:
        char = chr(code)
        if code < 0x250:
            plain = " " if code == 0xA0 else char
        elif char in _LOOKALIKES:
            plain = _LOOKALIKES[char]
        elif (digit := unicodedata.decimal(char, None)) is not None:
            plain = str(digit)
        else:
            form = unicodedata.normalize("NFKC", char)
            plain = form if len(form) == 1 and form.isascii() else char
        self[code] = ord(plain)
        return self[code]


_PLAIN = _PlainCharacters()
_FOREIGN = re.compile("[^\x00-\x9f\xa1-ɏ]")
# The words for 0 to 9 in English, German, French and Spanish.
_DIGIT_WORDS = {
    word: str(value)
    for words in (
        "zero one two three four five six seven eight nine",
        "null eins zwei drei vier fünf sechs sieben acht neun",
        "zéro un deux trois quatre cinq six sept huit neuf",
        "cero uno dos tres cuatro cinco seis siete ocho nueve",
    )
    for value, word in enumerate(words.split())
}
_DIGIT = rf"(?:{'|'.join(sorted(_DIGIT_WORDS, key=len, reverse=True))})"
_DOT_WORD = "(?:dot|punkt|punto|point)"
# Before a bracket a match starts at the first of several spaces only, so long runs are read once.
_DOT = rf"(?:(?<!\s)\s*[\[({{<]\s*(?:{_DOT_WORD}|\.)\s*[\])}}>]\s*|(?<=\w)\s+{_DOT_WORD}\s+(?=\w))"
_REWRITE = re.compile(
    rf"(?P<none>[­​-‏⁠﻿]+)"
    rf"|(?P<digits>\b{_DIGIT}(?:[\s,-]{{1,3}}(?:{_DIGIT}|[0-9]))*\b)"
    rf"|(?P<at>(?<!\s)\s*[\[({{<]\s*(?:at|arroba|@)\s*[\])}}>]\s*|(?<=\w)\s+at\s+(?=[\w-]+{_DOT}\w))"
    rf"|(?P<plus>\bplus\s+(?=[0-9]|{_DIGIT}\b))"
    rf"|(?P<dot>{_DOT})",
    re.IGNORECASE,
)
_NEXT_DOT = re.compile(_DOT, re.IGNORECASE)
# Every text that _REWRITE changes has one of these.  A single digit word counts only beside a dot, so it needs no test.
_SIGNS = re.compile(rf"[­​-‏⁠﻿]|[\[({{<]\s*(?:[aA][tT]|(?i:arroba)|@|\.|(?i:{_DOT_WORD}))\s*[\])}}>]")
_SPELLED = re.compile(rf"\b(?:{_DIGIT}[\s,-]{{1,3}}(?:{_DIGIT}|[0-9])|plus\s+(?:[0-9]|{_DIGIT}\b)|{_DOT_WORD}\s)", re.IGNORECASE)


def _disguised(text: str) -> bool:
    return bool(_SIGNS.search(text) or _SPELLED.search(text))


_WORD = re.compile(rf"{_DIGIT}|[0-9]", re.IGNORECASE)


def _digits(match: str) -> str:
    return "".join(_DIGIT_WORDS.get(w.lower(), w) for w in _WORD.findall(match))


class Rewritten:
    """A text without disguises, and the way from its spans back to the source."""

    def __init__(self, source: str):
        self.text, self.starts, self.sources = "", [], []
        parts, length, done = [], 0, 0

        def add(piece: str, start: int, end: int, copied: bool) -> None:
            nonlocal length
            if piece:
                self.starts.append(length)
                self.sources.append((start, end, copied))
                parts.append(piece)
                length += len(piece)

        for m in _REWRITE.finditer(source):
            if m.lastgroup == "digits" and m[0].isalpha():
                # A single digit word counts only beside a dot, as in an address.
                after_dot = m.start() == done > 0 and parts[-1] == "."
                if not after_dot and not _NEXT_DOT.match(source, m.end()):
                    continue
            add(source[done : m.start()], done, m.start(), True)
            new = {"none": "", "at": "@", "plus": "+", "dot": "."}.get(m.lastgroup)
            add(_digits(m[0]) if new is None else new, *m.span(), False)
            done = m.end()
        add(source[done:], done, len(source), True)
        self.text = "".join(parts)

    def in_source(self, start: int, end: int) -> tuple[int, int]:
        i, j = bisect_right(self.starts, start) - 1, bisect_right(self.starts, end - 1) - 1
        (first, _, copied), (last, last_end, last_copied) = self.sources[i], self.sources[j]
        return first + (start - self.starts[i]) * copied, last + end - self.starts[j] if last_copied else last_end


def identifiers(text: str | None) -> tuple[list[Span], list[Span]]:
    """The plain spans of a text, and those that only its rewritten form shows whole.

    Where a disguise hides a part of an identifier, the plain pattern may find the
    rest of it; both spans are reported, and they overlap.
    """
    if not text:
        return [], []
    plain = plain_identifiers(text)
    seen = text.translate(_PLAIN) if _FOREIGN.search(text) else text
    if _disguised(seen):
        rewritten = Rewritten(seen)
        hidden = [(kind, *rewritten.in_source(a, b)) for kind, a, b in plain_identifiers(rewritten.text)]
    elif seen != text:
        hidden = plain_identifiers(seen)
    else:
        return plain, []
    known = {kind: ([a for k, a, _ in plain if k == kind], [b for k, _, b in plain if k == kind]) for kind in KINDS}

    def within_plain(kind: str, start: int, end: int) -> bool:
        # Plain spans of a kind come in order and don't overlap.
        starts, ends = known[kind]
        i = bisect_right(starts, start) - 1
        return i >= 0 and end <= ends[i]

    return plain, [span for span in hidden if not within_plain(*span)]


def _written_out(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))


def masked(text: str | None) -> str | None:
    """The text with each identifier replaced by its kind in brackets, overlapping ones together."""
    plain, hidden = identifiers(text)
    parts, done = [], 0
    for kind, start, end in sorted(plain + hidden, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return text if not parts else "".join([*parts, text[done:]])


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """docs with all identifiers in text masked; every row and column stays."""

    def redact(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(masked, na_action="ignore")

    return docs.withColumn("text", F.pandas_udf(redact, "string")("text"))


FOUND = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_hidden long"


def personal_data_spans(docs: DataFrame) -> DataFrame:
    """One row for each row of docs (doc_id, text), with the columns of FOUND.

    The counts and base_sha256 are of the plain spans; spans holds all of them
    as kind:start:end, and n_hidden counts the disguised ones.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in FOUND.split(", ")]
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                plain, hidden = identifiers(text)
                counts = [sum(k == kind for k, _, _ in plain) for kind in KINDS]
                rows.append((*counts, hashlib.sha256(_written_out(plain).encode()).hexdigest(), _written_out(plain + hidden), len(hidden)))
            kinds = [*[pa.int64()] * 4, pa.string(), pa.string(), pa.int64()]
            found = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *found], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(find, FOUND)


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return personal_data_spans(read_documents(spark, source_dir))
