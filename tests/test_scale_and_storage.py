"""Positions on sampled ranges, long chains, CSV values, the commit log and forecasts."""

from __future__ import annotations

import datetime as dt
import logging
import re

import pytest
from pyspark.sql import functions as F

from tillroll.plans import planning
from tillroll.operators.components import connected
from tillroll.operators.ranking import with_positions
from tillroll.operators.upsert import conflicts
from tillroll.plans.load import run_daily_load
from tillroll.plans.models import weekly_forecast
from tillroll.plans.recommendations import recommend
from tillroll.sources.tables import read_sources
from tillroll.sources.warehouse import Warehouse


def test_positions_are_exact_when_ranges_are_sampled_thinly(spark):
    key = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
    spark.conf.set(key, "1")
    try:
        placed = with_positions(spark.range(0, 50_000, 1, 16).withColumn("x", F.xxhash64("id")), [F.col("x")])
        right = placed.agg(F.countDistinct("position"), F.max("position"), F.min("position")).first()
        assert tuple(right) == (50_000, 50_000, 1)
    finally:
        spark.conf.unset(key)


def test_a_chain_of_500_is_one_component(spark):
    links = spark.range(1, 500).select((F.col("id") * 7 % 500).alias("u"), ((F.col("id") + 1) * 7 % 500).alias("v"))
    found = connected(links)
    assert found.count() == 499 and found.where("component <> 0").isEmpty()


def test_a_damaged_commit_log_is_an_error(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    assert warehouse.current_version() is None
    (tmp_path / "_commits").mkdir()
    (tmp_path / "_commits" / "part-0.json").write_text('{"version": "0001", "comm')
    with pytest.raises(Exception, match="(?i)malformed|parse"):
        warehouse.current_version()


def test_the_load_logs_rows_and_gate(spark, sf_small, tmp_path, caplog):
    with caplog.at_level(logging.INFO):
        run_daily_load(spark, read_sources(spark, sf_small), str(tmp_path), "2025-01-01", enforce_gates=False)
    text = caplog.text
    assert "landed 2025-01-01 products" in text and "cleaned" in text and "modelled" in text and "load gate" in text


def test_forecast_leaves_out_the_broken_week_and_counts_gaps(spark):
    monday = dt.date(2024, 12, 30)
    sales = [("p", monday - dt.timedelta(weeks=w), 10) for w in (1, 2, 4)] + [("p", monday, 1)]
    fact = spark.createDataFrame(sales, "product_key string, created_at_partition date, item_quantity int")
    row, = weekly_forecast(fact, spark.createDataFrame([("p", "hats")], "product_key string, category string")).collect()
    assert row.forecast_week == monday and row.weeks_of_history == 4
    assert 5 < row.recent_level < 10


def test_subtotals_move_each_line_once_to_count_orders(spark):
    lines = spark.createDataFrame([("2024", "2024-03", "Men", "Socks", 1), ("2024", "2024-03", "Men", "Jeans", 1)],
                                  "year string, month string, department string, category string, order_id long")
    counted = planning._distinct_at_every_level(lines, "order_id")
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 2  # lines by order, then counts by group; never the copies for the levels
    assert {(r.time_level, r.product_level, r.category): r.found for r in counted.collect()}["all", "department", None] == 1


def test_conflicts_are_counted_where_their_keys_meet(spark):
    old = spark.createDataFrame([(1, "a"), (2, "b")], "order_id long, product_key string")
    found = conflicts(old, old.union(old.where("order_id = 2")), ["order_id", "product_key"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"partial_count\(1\)[^\n]*\n[^\n]*Exchange hashpartitioning\(order_id", plan)
    assert [tuple(r) for r in found.collect()] == [(2, "b", 2)]


def test_offers_are_summed_up_where_a_buyer_s_candidates_meet(spark):
    sales = [(o, p, u, dt.date(2024, 1, 1)) for o, (u, p) in enumerate([("x", "a"), ("x", "b"), ("y", "b"), ("y", "c")])]
    fact = spark.createDataFrame(sales, "order_id long, product_key string, user_key string, created_at_partition date")
    products = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "product_key string, product_id long")
    users = spark.createDataFrame([("x", 10), ("y", 20)], "user_key string, user_id long")
    offered = recommend(fact, products, users)
    plan = offered._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"partial_sum\(boost[^\n]*\n[^\n]*Exchange hashpartitioning\(user_id", plan)
    assert sorted(map(tuple, offered.collect())) == [(10, 1, 3), (20, 1, 1)]
