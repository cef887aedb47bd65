"""Running totals along an order, when one key may hold most of the rows.

A window over a key runs in one task.  Here the rows of a key are cut into
chunks along their order: windows run within chunks, and each chunk starts from
the sums of the chunks before it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.session import new_workspace

# Rows of a chunk where the caller cuts chunks by a dense number.
CHUNK_ROWS = 1 << 16
# monotonically_increasing_id keeps the number of the partition above these bits.
_PARTITION_BITS = 33


def placed_in_order(rows: DataFrame, by: Sequence[str | Column], keep: Sequence[str | Column], name: str = "place") -> DataFrame:
    """The columns `keep` of all rows, with a number that grows along the order `by`.

    Rows are dealt by ranges of the order, so equal values of all of `by` share
    a task.  The result is a written table, because ranges are sampled anew in
    every run of a plan.
    """
    spark = rows.sparkSession
    numbered = rows.repartitionByRange(*by).sortWithinPartitions(*by).select(*keep, F.monotonically_increasing_id().alias(name))
    path = new_workspace(spark, "in-order")
    numbered.write.mode("append").parquet(path)
    return spark.read.schema(numbered.schema).parquet(path)


def place_chunk(place: str = "place") -> Column:
    """The chunk of a row numbered by placed_in_order."""
    return F.shiftright(place, _PARTITION_BITS)


def running_totals(rows: DataFrame, keys: Sequence[str], chunk: Column, order: Sequence[str], sums: Mapping[str, Column]) -> DataFrame:
    """rows with the sum of each column of `sums` over all rows of the key up to and including this one.

    `chunk` must not fall along the order, and `order` must tell the rows of a
    key apart.  Keys must not be NULL.
    """
    rows = rows.withColumn("_chunk", chunk)
    per_chunk = rows.groupBy(*keys, "_chunk").agg(*(F.sum(c).alias(f"_{name}") for name, c in sums.items()))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = per_chunk.select(*keys, "_chunk", *(F.coalesce(F.sum(f"_{name}").over(earlier), F.lit(0)).alias(f"_{name}") for name in sums))
    within = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    totals = {name: F.sum(c).over(within) for name, c in sums.items()}
    joined = rows.withColumns(totals).join(before, [*keys, "_chunk"])
    return joined.withColumns({name: F.col(name) + F.col(f"_{name}") for name in sums}).drop("_chunk", *(f"_{name}" for name in sums))
