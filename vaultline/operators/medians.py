"""Exact medians of many columns at once, from counted values.

Equal values are added up before the shuffle, so a value repeated a billion times
costs one row per partition.  The counted values are then dealt by ranges with
running totals, and no task holds a whole column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.operators.running import place_chunk, placed_in_order, running_totals


def counted_values(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """(name, v, n): how often each non-NULL value of each column occurs; the columns share one type."""
    values = [F.struct(F.lit(name).alias("name"), c.alias("v")) for name, c in columns.items()]
    return df.select(F.inline(F.array(*values))).where(F.col("v").isNotNull()).groupBy("name", "v").agg(F.count("*").alias("n"))


def medians_of_counts(counts: DataFrame) -> dict[str, float]:
    """The median of each name in counts (name, v, n), where v is a number; halves between two values are exact."""
    placed = placed_in_order(counts, ["name", "v"], ["name", "v", "n"])
    upto = running_totals(placed, ["name"], place_chunk(), ["place"], {"upto": F.col("n")})
    sizes = placed.groupBy("name").agg(F.sum("n").alias("size"))
    # The values of ranks (size - 1) div 2 and size div 2, counted from 0.
    middle = [F.min(F.when(F.col("upto") > F.floor(rank / 2), F.col("v"))) for rank in (F.col("size") - 1, F.col("size"))]
    picks = upto.join(sizes, "name").groupBy("name").agg(*(m.alias(k) for m, k in zip(middle, "ab"))).collect()
    return {r["name"]: _halfway(r["a"], r["b"]) for r in picks}


def exact_medians(df: DataFrame, columns: Mapping[str, Column]) -> dict[str, float | None]:
    """The median of each column, None where it has no value.

    Columns are integers, amounts with at most two decimals, or doubles.
    """
    kinds = dict(df.select(*(c.alias(name) for name, c in columns.items())).dtypes)
    found: dict[str, float | None] = dict.fromkeys(columns)
    for floating, target in ((True, "double"), (False, "decimal(38,2)")):
        own = {name: c.cast(target) for name, c in columns.items() if (kinds[name] in ("float", "double")) == floating}
        if own:
            found.update(medians_of_counts(counted_values(df, own)))
    return found


def medians_so_far(counts: DataFrame, years: Sequence[int]) -> DataFrame:
    """(name, year, median): for each of `years`, the median of all values up to it, from counts (name, v, year, n).

    The values are dealt by ranges.  Totals per range and year tell in which range
    a year's median lies, and only that range is looked through for it.
    """
    placed = placed_in_order(counts, ["name", "v"], ["name", "v", "year", "n"])
    placed = placed.select("name", place_chunk().alias("range"), "v", F.col("year").alias("since"), "n")
    ranges = placed.groupBy("name", "range", F.col("since").alias("year")).agg(F.sum("n").alias("n"))
    every = ranges.select("name", "range").distinct().select("name", "range", F.explode(F.lit(list(years))).alias("year"), F.lit(0).alias("n"))
    over_years = Window.partitionBy("name", "range").orderBy("year")
    own = ranges.union(every).groupBy("name", "range", "year").agg(F.sum("n").alias("n")).withColumn("n", F.sum("n").over(over_years))
    year = Window.partitionBy("name", "year")
    own = own.withColumns({"upto": F.sum("n").over(year.orderBy("range")), "size": F.sum("n").over(year)})
    ranks = F.array_distinct(F.array(F.floor((F.col("size") - 1) / 2), F.floor(F.col("size") / 2)))
    own = own.select("name", "range", "year", "n", "upto", F.explode(ranks).alias("rank")).where("upto > rank and upto - n <= rank")
    inside = own.select("name", "range", "year", "rank", (F.col("rank") - F.col("upto") + F.col("n")).alias("skip"))
    values = inside.join(placed, ["name", "range"]).where("since <= year").groupBy("name", "year", "rank", "skip", "v").agg(F.sum("n").alias("n"))
    reached = values.withColumn("upto", F.sum("n").over(Window.partitionBy("name", "year", "rank").orderBy("v"))).where("upto > skip")
    middle = reached.groupBy("name", "year", "rank").agg(F.min("v").alias("v"))
    return middle.groupBy("name", "year").agg(((F.min("v") + F.max("v")) / 2).cast("double").alias("median"))


def _halfway(a: Decimal | float, b: Decimal | float) -> float:
    return float((a + b) / 2)
