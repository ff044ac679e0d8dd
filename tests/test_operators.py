"""Generic operators on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tillroll.functions.hashing import content_hash, null_safe_hash
from tillroll.operators.dedupe import survivor
from tillroll.operators.ranking import lower_median, with_positions
from tillroll.operators.upsert import MergeConflictError, Scope, conflicts, upsert
from tillroll.plans.calendar import build_dim_date


def test_survivor_orders_nulls_last_and_ignores_input_order(spark):
    rows = [(1, None, "b"), (1, 5, "z"), (1, 5, "a"), (2, None, None), (None, 1, "x")]
    for seed in range(3):
        random.Random(seed).shuffle(rows)
        df = spark.createDataFrame(rows, "k long, v long, t string").repartition(3)
        got = {r.k: (r.v, r.t) for r in survivor(df, ["k"], ["v", "t"]).collect()}
        assert got == {1: (5, "a"), 2: (None, None), None: (1, "x")}


def test_survivor_compares_text_by_code_point(spark):
    df = spark.createDataFrame([(1, "é"), (1, "z"), (1, "Z")], "k long, t string")
    assert survivor(df, ["k"], ["t"]).collect()[0].t == "Z"


def test_content_hash_skips_nulls_and_null_safe_hash_does_not(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "b", None)], "x string, y string, z string")
    plain = {r.h for r in df.select(content_hash(df, ["x", "y", "z"]).alias("h")).collect()}
    safe = {r.h for r in df.select(null_safe_hash(df, ["x", "y", "z"]).alias("h")).collect()}
    assert len(plain) == 1 and len(safe) == 2


def test_content_hash_text_forms(spark):
    ts = dt.datetime(2024, 3, 1, 23, 30, 0, 120000, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(7, 47.5, 12.0, ts)], "i long, d double, e double, t timestamp")
    got = df.select(content_hash(df, ["i", "d", "e", "t"]).alias("h")).collect()[0].h
    want = df.select(F.md5(F.lit("7,47.5,12.0,2024-03-01 23:30:00.12")).alias("h")).collect()[0].h
    assert got == want


def _fact(spark, rows):
    return spark.createDataFrame(rows, "order_id long, product_key string, status string, "
                                       "shipped_at int, day date")


def test_upsert_updates_inserts_keeps_and_overwrites_with_null(spark):
    d = dt.date(2024, 5, 1)
    target = _fact(spark, [(1, "a", "Shipped", 20240502, d), (2, "b", "Shipped", 20240502, d),
                           (3, None, "Complete", None, d)])
    source = _fact(spark, [(1, "a", "Processing", None, d), (4, "c", "Processing", None, d),
                           (3, None, "Complete", None, d)])
    merged = upsert(target, source, ["order_id", "product_key"], scope=Scope("day", "2015-01-01"))
    got = sorted(merged.collect(), key=lambda r: (r.order_id, r.product_key or ""))
    assert [(r.order_id, r.status, r.shipped_at) for r in got] == [
        (1, "Processing", None), (2, "Shipped", 20240502), (3, "Complete", None),
        (3, "Complete", None), (4, "Processing", None)]


def test_upsert_out_of_scope_rows_never_match(spark):
    old = dt.date(2014, 6, 1)
    target = _fact(spark, [(1, "a", "Shipped", None, old)])
    merged = upsert(target, target, ["order_id", "product_key"], scope=Scope("day", "2015-01-01"))
    assert merged.count() == 2
    bound_1900 = upsert(target, target, ["order_id", "product_key"], scope=Scope("day", "1900-01-01"))
    assert bound_1900.count() == 1


def test_upsert_moves_row_to_new_day_and_keeps_unlisted_columns(spark):
    target = _fact(spark, [(1, "a", "Shipped", 1, dt.date(2024, 5, 1))])
    source = _fact(spark, [(1, "a", "Returned", 2, dt.date(2024, 4, 30))])
    merged = upsert(target, source, ["order_id", "product_key"], update_columns=["day", "status"])
    row = merged.collect()[0]
    assert (row.day, row.status, row.shipped_at) == (dt.date(2024, 4, 30), "Returned", 1)


def test_upsert_fails_on_multiple_match(spark):
    d = dt.date(2024, 5, 1)
    target = _fact(spark, [(1, "a", "Shipped", None, d)])
    source = _fact(spark, [(1, "a", "Shipped", None, d), (1, "a", "Complete", None, d)])
    assert conflicts(target, source, ["order_id", "product_key"]).collect()[0].match_count == 2
    with pytest.raises(MergeConflictError):
        upsert(target, source, ["order_id", "product_key"])
    unchecked = upsert(target, source, ["order_id", "product_key"], check=False)
    with pytest.raises(SparkRuntimeException, match="several source rows: order_id=1 product_key=a"):
        unchecked.select("status").collect()


def test_doubled_source_rows_that_match_nothing_are_all_inserted(spark):
    d, keys = dt.date(2024, 5, 1), ["order_id", "product_key"]
    target = _fact(spark, [(1, "a", "Shipped", None, d), (None, "a", "Shipped", None, d), (2, "b", "Shipped", None, None)])
    source = _fact(spark, [(None, "a", "Shipped", None, d)] * 2 + [(2, "b", "Complete", None, None)] * 2 + [(7, "x", "Complete", None, d)] * 2)
    merged = upsert(target, source, keys, scope=Scope("day", "2015-01-01"), check=False)
    assert merged.count() == 9
    assert merged.where("order_id = 1").first().status == "Shipped"


@pytest.mark.parametrize("day, dow, week, iso, last", [
    ("2016-01-01", 6, 0, "2015-W53", "2016-01-31"),
    ("2016-01-03", 1, 1, "2015-W53", "2016-01-31"),
    ("2020-02-29", 7, 8, "2020-W09", "2020-02-29"),
    ("2023-01-01", 1, 1, "2022-W52", "2023-01-31"),
    ("2024-12-30", 2, 52, "2025-W01", "2024-12-31"),
    ("2030-12-31", 3, 52, "2031-W01", "2030-12-31"),
])
def test_calendar_attributes(spark, day, dow, week, iso, last):
    cal = build_dim_date(spark)
    row = cal.where(F.col("date_actual") == F.lit(day).cast("date")).collect()[0]
    assert (row.day_of_week, row.week_of_year, row.iso_year_week, str(row.last_day_of_month)) == \
        (dow, week, iso, last)


def test_calendar_size_and_weekends(spark):
    cal = build_dim_date(spark)
    assert cal.count() == 5479
    assert cal.where("is_weekend").count() == 1566


def test_positions_match_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(0, 20)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v long")
    got = {r.id: (r.position, r.n) for r in
           with_positions(df, [F.col("v").desc(), F.col("id")], total_name="n", partitions=5).collect()}
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {r[0]: (i + 1, 500) for i, r in enumerate(expected)}


def test_lower_median_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [(g, rng.randint(-3, 9)) for g in "abc" for _ in range(rng.randint(1, 40))] + [("a", None)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r.g: r.m for r in lower_median(df, ["g"], "v", "m").collect()}
    for g in "abc":
        values = sorted(v for k, v in rows if k == g and v is not None)
        assert got[g] == values[(len(values) + 1) // 2 - 1]
