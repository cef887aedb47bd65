"""Deterministic MD5 hash keys and hashdiffs for the vault.

A value is normalised by printing it as text, trimming spaces at both ends,
upper-casing it and treating the empty string as missing.  A single-column key
is the lower-case hex MD5 of the normalised value.  A composite key writes each
missing part as the placeholder, joins the parts with the separator in the
declared order and hashes that text; a text made of placeholders alone is
missing.  Keys computed by other systems with the same rules stay compatible,
so the rules must not change.

A compact key stands for a hash key while rows are shuffled: the text itself where
that is shorter than its hash, or than a length that the caller allows.  Two compact
keys are equal where the hash keys are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for a missing part of a composite key, and the separator between parts.
NULL_PART = "^^"
SEPARATOR = "||"
_ONLY_PLACEHOLDERS = r"^(\^\^|\|\|)+\z"

# First character of a compact key that holds text; no hash begins with it.
_TEXT_MARK = "~"
_HASH_LENGTH = 32

# Comes before the bytes of a packed text that is no hash, which so are more than the 16 of any hash.
_NO_HASH = bytes(17)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalised(c: str | Column) -> Column:
    """Text, trimmed of spaces, upper-cased; NULL when empty."""
    return F.nullif(F.upper(F.trim(_col(c).cast("string"))), F.lit(""))


def joined(*values: Column) -> Column:
    """The text that is hashed for one or more normalised values, in the given order."""
    if not values:
        raise ValueError("a hash key needs at least one column")
    return values[0] if len(values) == 1 else F.concat_ws(SEPARATOR, *[F.coalesce(v, F.lit(NULL_PART)) for v in values])


def hash_of_text(text: Column, composite: bool, compact: bool = False, longest: int = _HASH_LENGTH) -> Column:
    """The hash key of a joined text, or with `compact` its stand-in, which is mostly much shorter.

    A stand-in has fewer than `longest` bytes or is the hash.  Somewhat longer texts
    still pack better than hashes where their parts are in other columns of the row.
    """
    key = F.md5(text)
    if compact:
        key = F.when(F.octet_length(text) < longest - 1, F.concat(F.lit(_TEXT_MARK), text)).otherwise(key)
    return F.when(~text.rlike(_ONLY_PLACEHOLDERS), key) if composite else key


def hash_key(*cols: str | Column) -> Column:
    """Hash key of one or more columns, in the given order."""
    return hash_of_text(joined(*map(normalised, cols)), len(cols) > 1)


def full_key(key: str | Column) -> Column:
    """The hash key that a compact key stands for; hash keys stay as they are."""
    key = _col(key)
    return F.when(key.startswith(_TEXT_MARK), F.md5(F.substring(key, 2, (1 << 31) - 1))).otherwise(key)


def packed_key(key: str | Column) -> Column:
    """A stored hash key in half as many bytes, for shuffles; unpacked_key gives back the text, whatever it is."""
    key = _col(key)
    is_hash = key.rlike(r"^[0-9a-f]{32}\z")
    return F.when(is_hash, F.unhex(key)).otherwise(F.concat(F.lit(_NO_HASH), key.cast("binary")))


def unpacked_key(key: str | Column) -> Column:
    """The text that packed_key took."""
    key = _col(key)
    text = F.substring(key, len(_NO_HASH) + 1, (1 << 31) - 1).cast("string")
    return F.when(F.octet_length(key) == _HASH_LENGTH // 2, F.lower(F.hex(key))).otherwise(text)
