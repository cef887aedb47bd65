"""Typing rules for the staged feeds.

Two rule sets exist.  The lake is lenient: a value that does not parse becomes
NULL.  The warehouse is strict: a row with an unparseable amount or customer id
is rejected as a whole and sent to quarantine.  Both accept the same spellings,
so the validity tests below are shared.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An amount is an optional minus sign, digits, and optionally a point with one
# or two digits, after trimming spaces ("12", "-12.5", " 12.75 ").
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
# A customer id written as text is an optional minus sign and digits.
INTEGER_PATTERN = r"^-?[0-9]+\z"

# A timestamp counts microseconds in 64 bits; larger values have no timestamp at all.
_MAX_EPOCH_MS = (2**63 - 1) // 1000


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_amount_text(c: str | Column) -> Column:
    """True when the trimmed text is a well-formed amount; NULL for NULL input."""
    return F.trim(_col(c)).rlike(AMOUNT_PATTERN)


def amount_decimal(c: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """Exact decimal of a well-formed amount text; NULL for anything else or on overflow."""
    return F.when(is_amount_text(c), F.trim(_col(c)).try_cast(f"decimal({precision},{scale})"))


def amount_whole_units(c: str | Column) -> Column:
    """Lake rule: a well-formed amount truncated toward zero to int, else NULL.

    12.75 gives 12 and -12.75 gives -12; values beyond the int range give NULL.
    """
    return amount_decimal(c, 38, 2).try_cast("int")


def int_id(c: str | Column) -> Column:
    """Integer customer id from text: trimmed digits that fit 32 bits, else NULL."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast("int"))


def amount_valid(c: str | Column) -> Column:
    """Warehouse validity of an amount: NULL or a well-formed amount that fits decimal(18,2)."""
    return _col(c).isNull() | amount_decimal(c).isNotNull()


def int_id_valid(c: str | Column) -> Column:
    """Warehouse validity of a text customer id: NULL or digits fitting a 32-bit int."""
    return _col(c).isNull() | int_id(c).isNotNull()


def _epoch_ms_in_range(ms: Column) -> Column:
    return ms.between(-_MAX_EPOCH_MS, _MAX_EPOCH_MS)


def event_from_epoch_ms(c: str | Column) -> Column:
    """Lake rule: 1970-01-01 plus the value in milliseconds, milliseconds kept (UTC wall time).

    Built on timestamp_ntz arithmetic, so the session time zone plays no part.
    """
    ms = _col(c)
    return F.when(_epoch_ms_in_range(ms), F.timestamp_add("MILLISECOND", ms, _epoch()))


def event_from_epoch_ms_whole_seconds(c: str | Column) -> Column:
    """Warehouse rule: 1970-01-01 plus (value div 1000) seconds, the fraction dropped.

    Integer division truncates toward zero, as the warehouse's integer division does.
    """
    ms = _col(c)
    return F.when(_epoch_ms_in_range(ms), F.timestamp_add("MILLISECOND", ms - ms % 1000, _epoch()))
