"""Joins in which a few keys hold a large share of the rows.

Adaptive execution splits a skewed join only where both sides come straight from a
shuffle.  Where one side is an aggregate on the join key, all rows of a key meet in
one task.  These joins find the frequent keys with a sketch first and deal the rows
of those keys, and only those, over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

# A key is hot above this share of the rows.  There are at most 1 / SHARE hot keys, however many rows.
SHARE = 0.002
# A task can sort and compare about this many rows without spilling them.
TASK_ROWS = 250_000


def frequent_keys(rows: DataFrame, key: Sequence[str], share: float = SHARE) -> tuple[list[int], int]:
    """hot_keys, and the number of rows, which the same scan counts."""
    counted = Observation()
    found = rows.select(_hashed(key).alias("key")).observe(counted, F.count(F.lit(1)).alias("rows")).stat.freqItems(["key"], share).first()
    return [k for k in found[0] or [] if k is not None], int(counted.get["rows"])


def hot_keys(rows: DataFrame, key: Sequence[str], share: float = SHARE) -> list[int]:
    """The hashes of all keys that hold at least `share` of the rows, and perhaps of a few others."""
    return frequent_keys(rows, key, share)[0]


def _hashed(key: Sequence[str]) -> Column:
    return F.xxhash64(*key)


def in_small_parts(rows: DataFrame, size: int, *key: str) -> DataFrame:
    """The rows, `size` at most, shuffled by key into parts that a task can sort in memory.

    Adaptive execution merges parts by their compressed bytes, and tasks then spill rows
    that compress well.  It gives each core a part at least, so few rows are left to it.
    """
    spark = rows.sparkSession
    if size <= TASK_ROWS * spark.sparkContext.defaultParallelism:
        return rows.repartition(*key)
    return rows.repartition(max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // TASK_ROWS)), *key)


def spread_join(many: DataFrame, few: DataFrame, key: Sequence[str], how: str, pieces: int | None = None, keys_from: DataFrame | None = None, distinct: bool = False) -> DataFrame:
    """many.join(few, key, how) with the rows of hot keys of `many` dealt over `pieces` tasks.

    few holds each key a few times at most; its rows for hot keys are copied to every
    piece.  how is inner, left, left_semi or left_anti.  pieces is by default the
    number of shuffle partitions.  The frequent keys are looked for in `keys_from`
    where that is cheaper to read than `many` and has them too.  With `distinct`,
    equal rows collapse, without another shuffle.  They do so after the shuffle only:
    most rows have no equal, and a task that looked for some before it would hold, or
    spill, nearly all rows that it reads.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"rows of {how} joins can't be dealt over several tasks")
    hot, size = frequent_keys(many if keys_from is None else keys_from, key)
    if not hot:
        joined = (in_small_parts(many, size, *key) if distinct else many).join(few, list(key), how)
        return joined.distinct() if distinct else joined
    pieces = pieces or int(many.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = _hashed(key).isin(hot)
    # Equal rows must meet in one piece to collapse.
    number = F.xxhash64(*many.columns) if distinct else F.monotonically_increasing_id()
    dealt = many.withColumn("_piece", F.when(is_hot, F.pmod(number, F.lit(pieces))).otherwise(0))
    last = F.when(is_hot, F.lit(pieces - 1)).otherwise(0).cast("long")
    copied = few.withColumn("_piece", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    joined = (in_small_parts(dealt, size, *key, "_piece") if distinct else dealt).join(copied, [*key, "_piece"], how)
    return (joined.distinct() if distinct else joined).drop("_piece")
