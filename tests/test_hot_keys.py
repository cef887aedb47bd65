"""Joins and running totals when one key holds half of all rows."""

from __future__ import annotations

import os
import statistics

import pytest
from pyspark.sql import functions as F

from vaultline.operators import hot_keys as hot
from vaultline.operators import vault as V
from vaultline.operators.hot_keys import hot_keys, spread_join
from vaultline.operators.running import place_chunk, placed_in_order, running_totals
from vaultline.plans import warehouse as W
from vaultline.specs import FULL_MODEL

from .conftest import rows_of_spark


@pytest.fixture(scope="module")
def skewed(spark):
    """40,000 made-up rows, half of them with the key 'hot' and some with none."""
    key = F.when(F.col("id") % 2 == 0, F.lit("hot")).when(F.col("id") % 97 != 0, F.concat(F.lit("k"), F.col("id") % 5000))
    return spark.range(40_000).select(key.alias("key"), "id").repartition(8)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_spread_join_equals_a_plain_join(spark, skewed, how):
    few = skewed.groupBy("key").agg(F.count("*").alias("n")).where("key = 'hot' or n % 2 = 0")
    got = spread_join(skewed, few, ["key"], how, pieces=16)
    want = skewed.join(few, ["key"], how)
    assert got.columns == want.columns
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


@pytest.fixture
def as_dealt(spark):
    """Small shuffles stay as they are dealt, as large ones do, and joins aren't broadcast."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_no_task_reads_over_twice_the_median(spark, skewed, as_dealt):
    few = skewed.groupBy("key").agg(F.count("*").alias("n"))
    joined = spread_join(skewed.where("key is not null"), few, ["key"], "inner", pieces=400)
    sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == int(spark.conf.get("spark.sql.shuffle.partitions")) and max(sizes) <= 2 * statistics.median(sizes)
    assert len(hot_keys(skewed, ["key"])) <= 500


def test_running_totals_of_a_hot_key(skewed, as_dealt):
    rows = skewed.where("key is not null")
    placed = placed_in_order(rows, ["key", "id"], ["key", "id"])
    assert placed.select(place_chunk()).where("key = 'hot'").distinct().count() > 1
    got = running_totals(placed, ["key"], place_chunk(), ["place"], {"n": F.lit(1), "ids": F.col("id")}).where("key = 'hot'").collect()
    assert sorted((r["id"], r["n"], r["ids"]) for r in got) == [(2 * i, i + 1, i * (i + 1)) for i in range(20_000)]


def test_equal_rows_collapse_after_the_shuffle_only(spark):
    """A task that looks for equal rows among all that it reads would have to hold or spill them."""
    rows = spark.range(3000).select((F.col("id") % 1500).alias("key"), F.lit("x").alias("v"))
    got = spread_join(rows, rows.where("key < 5").select("key").distinct(), ["key"], "left_anti", distinct=True)
    assert got.count() == 1495
    plan = got._jdf.queryExecution().sparkPlan().toString()
    assert plan.index("HashAggregate") < plan.index("RepartitionByExpression" if "RepartitionByExpression" in plan else "Exchange hashpartitioning(key")


@pytest.mark.parametrize("load", ["link", "satellite"])
def test_many_rows_are_compared_in_small_parts(spark, data_dir, monkeypatch, load):
    """Adaptive execution would merge the parts again, until a task has more rows than it can sort in memory."""
    staged = W.stages_from_inputs(spark, os.path.join(data_dir, "sf0.001"), ("traffic",))["traffic"]
    link, sat = FULL_MODEL.links[4], FULL_MODEL.sats[3]

    def rows():
        if load == "link":
            return V.first_year_link_rows(staged.select(*link.columns, "year"), link)
        return V.satellite_history_rows(staged.select(*sat.columns, "year"), sat, list(range(2013, 2021)))

    want = rows_of_spark(rows())
    monkeypatch.setattr(hot, "TASK_ROWS", 100)
    assert rows_of_spark(rows()) == want
    sizes = [r["count"] for r in rows().groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) <= 300
