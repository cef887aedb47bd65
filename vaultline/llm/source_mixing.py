"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a sequence of slots.  Slot i stands at the i-th point of the golden-ratio
sequence, and the source whose share of the cumulative weights holds that point
fills it, so every stretch of the mix has nearly the wanted proportions.  Each
source's documents are shuffled and laid end to end, as often as its target asks
for, and cut into equally long blocks, one for each of its slots in turn.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.llm.store import written
from vaultline.operators.running import CHUNK_ROWS, running_totals

# The fractional parts of the golden ratio and of 2**20 times the ratio.
_GOLDEN, _GOLDEN_HIGH = 0.6180339887498949, 0.607787409740351
WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, share: float, limit: float) -> DataFrame:
    """sizes (source_id, source_size, weight) with `target`: how much each source gives to the mix.

    Targets add up to `share` times all sizes and follow the weights, except that
    none is above `limit` times its source's size; what such sources can't give goes
    to the others by weight.  Where all sources are at their limit, the sum is less.
    """
    most = limit * F.col("source_size")
    # Sources reach their limits in the order of limit by weight.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "source_id")
    full, everyone = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = share * F.sum("source_size").over(everyone) - F.coalesce(F.sum(most).over(full), F.lit(0.0))
    weights = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(full), F.lit(0.0))
    levels = sizes.withColumn("level", left / weights)
    # The level that counts is that of the first source below its limit; the level never falls along the order.
    free = F.min(F.when(F.col("weight") * F.col("level") < most, F.struct(F.col("source_size") / F.col("weight"), "source_id", "level"))).over(everyone)["level"]
    return levels.withColumn("target", F.coalesce(F.least(most, F.col("weight") * free), most)).drop("level")


def _point(i: Column) -> Column:
    """The fractional part of i times the golden ratio, for i below 2**40."""
    high, low = F.shiftright(i, 20), i.bitwiseAND((1 << 20) - 1)
    x = high * F.lit(_GOLDEN_HIGH) + low * F.lit(_GOLDEN)
    return x - F.floor(x)


def slot_schedule(targets: DataFrame, block: int) -> DataFrame:
    """slot, source_id and turn (from 0 in each source): which source fills each slot of the mix.

    targets holds source_id and target.  A source that no point fell on gets one
    slot after the others.
    """
    spark = targets.sparkSession
    some = targets.where("target >= 0.5").select("source_id", "target")
    total, n_sources = some.agg(F.sum("target"), F.count("*")).first()
    n_slots = max(1, round((total or 0) / block))
    # A source meets only the slots of the cells that its interval touches.
    cells = max(1, round(n_slots**0.5))
    end = F.sum("target").over(Window.orderBy("source_id")) / F.lit(total or 1.0)
    shares = some.withColumn("to", end).withColumn("from", F.coalesce(F.lag("to").over(Window.orderBy("source_id")), F.lit(0.0)))
    shares = shares.withColumn("to", F.when(F.row_number().over(Window.orderBy("source_id")) == n_sources, F.lit(1.0)).otherwise(F.col("to")))
    touched = F.sequence(F.floor(F.col("from") * cells), F.least(F.floor(F.col("to") * cells), F.lit(cells - 1)))
    shares = shares.select("source_id", "from", "to", F.explode(touched).alias("cell"))
    slots = spark.range(n_slots).select(F.col("id").alias("slot"), _point(F.col("id")).alias("point"))
    slots = slots.withColumn("cell", F.floor(F.col("point") * cells))
    filled = slots.join(shares, "cell").where((F.col("point") >= F.col("from")) & (F.col("point") < F.col("to"))).select("slot", "source_id")
    filled = written(filled, "mix-slots")
    missed = some.join(filled.select("source_id").distinct(), "source_id", "left_anti")
    filled = filled.unionByName(missed.select((F.lit(n_slots) + F.col("source_id")).alias("slot"), "source_id"))
    turns = running_totals(filled, ["source_id"], F.floor(F.col("slot") / CHUNK_ROWS), ["slot"], {"turn": F.lit(1).cast("long")})
    return turns.withColumn("turn", F.col("turn") - 1)


def shuffled_documents(docs: DataFrame, seed: int) -> DataFrame:
    """docs (row_id, source_id, size) with `begin`: how much of its source lies before each, in random order.

    The order depends on the seed and on row_id alone.
    """
    chunks = max(1, docs.count() // CHUNK_ROWS)
    rows = docs.withColumn("order", F.xxhash64(F.lit(seed), "row_id"))
    chunk = F.floor((F.col("order") / F.lit(2.0**64) + 0.5) * chunks)
    rows = running_totals(rows, ["source_id"], chunk, ["order", "row_id", "size"], {"begin": F.col("size")})
    return rows.withColumn("begin", F.col("begin") - F.col("size")).drop("order")


def mix(placed: DataFrame, targets: DataFrame, slots: DataFrame, limit: float) -> DataFrame:
    """The mix in pieces of documents: slot, source_id, begin, start and length.

    placed comes from shuffled_documents, targets from source_targets and slots from
    slot_schedule.  source_id and begin tell the document; start is where the piece
    begins in it.  The pieces of a slot follow each other by pass and begin.
    """
    n_slots = slots.groupBy("source_id").agg(F.count("*").alias("n_slots"))
    sources = targets.join(n_slots, "source_id").select("source_id", "source_size", F.round("target").cast("long").alias("wanted"), "n_slots")
    passes = F.explode(F.sequence(F.lit(0), F.lit(max(0, math.ceil(limit) - 1)))).alias("pass")
    rows = placed.where("size > 0").join(sources, "source_id").select("*", passes)
    rows = rows.withColumn("low", F.col("pass") * F.col("source_size") + F.col("begin"))
    rows = rows.withColumn("high", F.least(F.col("low") + F.col("size"), "wanted")).where("high > low")

    def cut(turn: Column) -> Column:
        # Where a source's block begins; whole numbers, so that blocks differ by one at most.
        return F.floor(turn.cast("decimal(19,0)") * F.col("wanted") / F.col("n_slots")).cast("long")

    # The division may put an end one block too far or too early; empty pieces go below.
    first = F.greatest(F.lit(0), F.floor(F.col("low") / F.col("wanted") * F.col("n_slots")) - 1)
    last = F.least(F.col("n_slots") - 1, F.floor(F.col("high") / F.col("wanted") * F.col("n_slots")) + 1)
    pieces = rows.withColumn("turn", F.explode(F.sequence(first.cast("long"), last.cast("long"))))
    pieces = pieces.withColumn("from", F.greatest("low", cut(F.col("turn")))).withColumn("to", F.least("high", cut(F.col("turn") + 1))).where("to > from")
    pieces = pieces.select("source_id", "turn", "pass", "begin", (F.col("from") - F.col("low")).alias("start"), (F.col("to") - F.col("from")).alias("length"))
    return pieces.join(slots, ["source_id", "turn"]).drop("turn")


def _weights(sources: DataFrame) -> DataFrame:
    """Weights 5, 2, 1 and again, by the sources' names, the missing one last."""
    number = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    return sources.withColumn("source_id", number.cast("long")).withColumn("weight", F.element_at(F.array(*map(F.lit, (5.0, 2.0, 1.0))), (number % 3 + 1).cast("int")))


def document_mix(spark: SparkSession, source_dir: str, block: int = 1024, seed: int = 0) -> DataFrame:
    """How many words of each document a mix of one and a half times all words takes.

    Returns doc_id, size, source_size, target and taken.  A NULL text has no words and a
    NULL source is a source of its own.  Repeated rows are documents of their own, in an
    order that leaves equal ones alike.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    rows = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"))
    rows = written(rows, "document-sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = written(source_targets(_weights(sources), 1.5, 2.0), "source-targets")
    named = targets.select("source_id", F.col("source").alias("name"))
    rows = rows.join(named, F.col("source").eqNullSafe(F.col("name"))).select(F.col("doc_id").alias("row_id"), "source_id", "size")
    placed = written(shuffled_documents(rows, seed), "shuffled-documents")
    slots = written(slot_schedule(targets, block), "mix-schedule")
    taken = mix(placed, targets, slots, 2.0).groupBy("source_id", "begin").agg(F.sum("length").alias("taken"))
    # Documents without words begin where the next one does, and give nothing.
    full = placed.where("size > 0").join(taken, ["source_id", "begin"], "left")
    all_rows = full.unionByName(placed.where("size = 0").withColumn("taken", F.lit(0).cast("long")))
    wanted = targets.select("source_id", "source_size", "target")
    return all_rows.join(wanted, "source_id").select(F.col("row_id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
