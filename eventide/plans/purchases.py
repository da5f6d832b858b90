"""From views to purchases: conversion per item, and items that the same users buy.

Behaviours count only as written exactly: ``pv``, ``cart``, ``fav``, ``buy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ranking import top_n
from eventide.plans.hot_items import VIEW
from eventide.session import new_run_dir
from eventide.sinks.tables import write_table
from eventide.sources.tables import read_table

BUY = "buy"
SAVE = ("cart", "fav")
BASKET_PART = 1000  # items of one user that one task pairs with the user's others at a time


def item_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per viewed item: its viewers, and how many of them later saved and bought it.

    A user's first view and last save and purchase of an item decide, so each
    (item, user) pair is one partial row per task before the shuffle.
    """
    log = read_table(spark, base_dir, "behavior_log").filter(F.col("behavior").isin(VIEW, BUY, *SAVE))
    behavior = F.col("behavior")
    pairs = log.groupBy("item_id", "user_id").agg(
        F.min(F.when(behavior == VIEW, F.col("ts"))).alias("viewed"),
        F.max(F.when(behavior.isin(*SAVE), F.col("ts"))).alias("saved"),
        F.max(F.when(behavior == BUY, F.col("ts"))).alias("bought")).filter("viewed IS NOT NULL")
    counts = pairs.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("viewers"), F.count_if(F.col("saved") >= F.col("viewed")).alias("savers"),
        F.count_if(F.col("bought") >= F.col("viewed")).alias("buyers"))
    return counts.withColumn("conversion", F.col("buyers") / F.col("viewers"))


def bought_with(purchases: DataFrame, n: int = 5) -> DataFrame:
    """Per item, the ``n`` other items that most of its buyers bought too.

    ``purchases`` holds distinct (user_id, item_id) pairs. Only items with
    several buyers are paired within a user's basket. An item with a single
    buyer shares exactly that one with every other, so of a basket's single
    items only the ``n + 1`` smallest ids can reach a top ``n``, and the long
    tail of items that sold once never multiplies. Large baskets are paired in
    parts, which spreads one user's pairs over many tasks.
    """
    sold = purchases.groupBy("item_id").agg(F.count(F.lit(1)).alias("sold"))
    baskets = purchases.join(sold, "item_id").withColumn("single", F.col("sold") == 1).drop("sold")
    sizes = baskets.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / BASKET_PART).cast("int").alias("parts"))
    baskets = baskets.join(sizes, "user_id")
    others = baskets.select("user_id", F.col("item_id").alias("other_item_id"), F.col("single").alias("other_single"),
                            F.pmod(F.hash("item_id"), F.col("parts")).alias("part"))
    spread = baskets.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")

    several = (spread.filter("NOT single").join(others.filter("NOT other_single"), ["user_id", "part"])
                     .filter("item_id <> other_item_id")
                     .groupBy("item_id", "other_item_id").agg(F.count(F.lit(1)).alias("buyers")))
    # Pairs with a single item on either side have one buyer and rank by id alone.
    smallest = top_n(baskets.select("user_id", "single", F.col("item_id").alias("other_item_id")),
                     ["user_id", "single"], [F.asc("other_item_id")], n + 1).select(
        "user_id", "other_item_id", F.col("single").alias("other_single"))
    once = (baskets.select("user_id", "item_id", "single").join(smallest, "user_id")
                   .filter("item_id <> other_item_id AND (single OR other_single)")
                   .select("item_id", "other_item_id", F.lit(1).cast("long").alias("buyers")))
    return top_n(several.unionByName(once), ["item_id"], [F.desc("buyers"), F.asc("other_item_id")], n).select(
        "item_id", "rnk", "other_item_id", "buyers")


def bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five recommendations for every bought item, from what its buyers bought besides."""
    log = read_table(spark, base_dir, "behavior_log").filter(F.col("behavior") == BUY)
    folder = new_run_dir(spark, "bought_together")
    write_table(log.select("user_id", "item_id").distinct(), f"{folder}/purchases")
    return bought_with(spark.read.parquet(f"{folder}/purchases"))


ITEM_CONVERSION_SQL = """
WITH v AS (SELECT item_id, user_id, min(ts) AS viewed FROM behavior_log WHERE behavior = 'pv' GROUP BY ALL),
a AS (SELECT v.*,
        EXISTS (SELECT 1 FROM behavior_log b WHERE b.item_id = v.item_id AND b.user_id = v.user_id
                AND b.ts >= v.viewed AND b.behavior IN ('cart', 'fav')) AS saved,
        EXISTS (SELECT 1 FROM behavior_log b WHERE b.item_id = v.item_id AND b.user_id = v.user_id
                AND b.ts >= v.viewed AND b.behavior = 'buy') AS bought FROM v)
SELECT item_id, count(*) AS viewers, count(*) FILTER (saved) AS savers, count(*) FILTER (bought) AS buyers,
       count(*) FILTER (bought) / count(*) AS conversion FROM a GROUP BY item_id
"""

BOUGHT_TOGETHER_SQL = """
WITH p AS (SELECT DISTINCT user_id, item_id FROM behavior_log WHERE behavior = 'buy'),
c AS (SELECT a.item_id, b.item_id AS other_item_id, count(*) AS buyers
      FROM p a JOIN p b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY buyers DESC, other_item_id) AS INTEGER) AS rnk,
       other_item_id, buyers FROM c QUALIFY rnk <= 5
"""
