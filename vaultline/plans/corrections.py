"""Reloading years whose feeds were corrected, and keeping account of the keys that went with it.

The vault only ever adds rows, so a key that a corrected delivery no longer holds
would stay there unnoticed.  Such keys are written to a table beside the vault.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.hashing import full_key
from vaultline.operators.conform import WAREHOUSE, typed_rows
from vaultline.operators.staging import stage
from vaultline.plans import warehouse as W
from vaultline.sources import storage
from vaultline.specs import FULL_MODEL, STAGES, VaultModel

WITHDRAWN = "withdrawn_keys"
WITHDRAWN_SCHEMA = "table_name string, pk string, year int, delivered_elsewhere boolean"


def delivered_keys(stages: dict[str, DataFrame], model: VaultModel = FULL_MODEL) -> DataFrame:
    """(table_name, pk, year): every non-NULL hub and link key that each year's feeds carry."""
    parts = []
    for feed, staged in stages.items():
        keys = {h.table: h.pk for h in model.hubs if feed in h.feeds} | {lk.table: lk.pk for lk in model.links if lk.feed == feed}
        pairs = F.array(*(F.struct(F.lit(t).alias("table_name"), F.col(pk).alias("pk")) for t, pk in keys.items()))
        parts.append(staged.select("year", F.inline(pairs)).where(F.col("pk").isNotNull()).select("table_name", "pk", F.col("year").cast("int").alias("year")))
    return reduce(DataFrame.unionByName, parts).distinct()


def withdrawn_keys(before: DataFrame, after: DataFrame) -> DataFrame:
    """The keys of before (table_name, pk, year) that their year no longer has, and whether another year has them."""
    both = before.withColumn("kept", F.lit(False)).unionByName(after.withColumn("kept", F.lit(True)))
    by_year = both.groupBy("table_name", "pk", "year").agg(F.bool_or("kept").alias("kept"))
    anywhere = after.select("table_name", "pk").distinct().withColumn("delivered_elsewhere", F.lit(True))
    gone = by_year.where("not kept").drop("kept").join(anywhere, ["table_name", "pk"], "left")
    return gone.withColumn("delivered_elsewhere", F.coalesce("delivered_elsewhere", F.lit(False)))


def read_withdrawn(spark: SparkSession, root: str) -> DataFrame:
    return storage.read_table(spark, f"{root.rstrip('/')}/{WITHDRAWN}", spark.createDataFrame([], WITHDRAWN_SCHEMA).schema)


def reload_corrected(spark: SparkSession, corrected: dict[str, DataFrame], root: str) -> int:
    """Replace all years of the given feeds by the corrected delivery; returns how many withdrawn keys it recorded.

    corrected holds the staged inputs of every feed of the warehouse.  Withdrawn keys
    are written before any year is replaced and never twice, so a run that stopped
    can be repeated.  The vault itself stays as it is.
    """
    stored = W.stages_from_ods(spark, root, corrected, compact=True)
    arriving = {f: stage(typed_rows(rows, WAREHOUSE[f]), STAGES[f], compact=True) for f, rows in corrected.items()}
    gone = withdrawn_keys(delivered_keys(stored), delivered_keys(arriving)).withColumn("pk", full_key("pk"))
    fresh = gone.join(read_withdrawn(spark, root), ["table_name", "pk", "year"], "left_anti")
    recorded = storage.append_rows(fresh.select("table_name", "pk", "year", "delivered_elsewhere"), f"{root.rstrip('/')}/{WITHDRAWN}")
    years = {y for ys in W.feed_years(stored).values() for y in ys}
    W.load_staging_tables(spark, corrected, root, clear=years)
    return recorded
