"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from eventide.operators import scan
from eventide.plans import hot_items
from eventide.sources.tables import read_table


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_hot_items_prune_columns_push_the_filter_and_limit_per_task(spark, data_dir, capsys):
    log = read_table(spark, os.path.join(data_dir, "sf0.01"), "behavior_log")
    plan = _plan(hot_items.top_viewed(log), capsys)
    assert "EqualTo(behavior,pv)" in plan
    assert re.search(r"ReadSchema: struct<item_id:bigint,behavior:string,ts:bigint>", plan)
    assert "WindowGroupLimit" in plan
    assert "SortAggregate" not in plan


def test_chained_scans_shuffle_the_rows_once(spark, capsys):
    rows = spark.range(1000).select((F.col("id") % 7).cast("string").alias("k"), F.col("id").alias("t"),
                                    (F.col("id") % 13).cast("double").alias("v"))
    prev = scan.previous(rows, "k", "t", F.col("v"), out="p", width=64, keep_block=True)
    both = scan.running(prev, "k", "t", "min", value=F.col("v"), out="m", width=64)
    plan = _plan(both, capsys)
    # Exchanges that move whole rows carry the order column t; summaries do not.
    exchanges = re.findall(r"\) Exchange\nInput \[\d+\]: \[([^\]]*)\]", plan)
    row_shuffles = [cols for cols in exchanges if re.search(r"\bt#\d+", cols)]
    assert len(row_shuffles) == 1, exchanges
    assert "SortAggregate" not in plan


def test_reports_drop_hopeless_counts_before_they_are_sorted(spark, data_dir, capsys):
    plan = _plan(hot_items.hot_items_report(spark, os.path.join(data_dir, "sf0.01")), capsys)
    # The tree is printed from the result down, so what is below the ranking happens before it.
    tree = plan.split("\n\n")[0]
    assert "BroadcastHashJoin" in tree.split("WindowGroupLimit")[-1]
