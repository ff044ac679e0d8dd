"""Load jobs over a source extract folder, each in a fresh lake under the
session's checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillroll.operators.upsert import upsert
from tillroll.plans import audits, load, modeling, quarantine
from tillroll.plans.load import MERGE_RULES, gold_columns
from tillroll.plans.pipeline import clean, model, next_day_star_from_folder, star_from_folder
from tillroll.session import new_run_folder
from tillroll.sources import zones
from tillroll.sources.staging import stage
from tillroll.sources.tables import read_next_day_sources, read_sources
from tillroll.sources.warehouse import (WAREHOUSE_TABLES, Warehouse, read_fact_range,
                                        write_partitioned_fact)

LOAD_DATE = "2025-01-01"
NEXT_DATE = "2025-01-02"


def _lake(spark: SparkSession, purpose: str) -> str:
    return new_run_folder(spark, purpose)


def land_bronze_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    lake = _lake(spark, "land")
    landed = load.land(spark, read_sources(spark, folder), lake, LOAD_DATE)
    return load._counts(landed, "table_name", "rows_landed")


def bronze_to_silver_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    lake = _lake(spark, "clean")
    load.land(spark, read_sources(spark, folder), lake, LOAD_DATE)
    return load._counts(load.clean_zone(spark, lake, LOAD_DATE), "table_name", "row_count")


def silver_to_gold_modeling(spark: SparkSession, folder: str) -> DataFrame:
    lake = _lake(spark, "model")
    load.land(spark, read_sources(spark, folder), lake, LOAD_DATE)
    load.clean_zone(spark, lake, LOAD_DATE)
    return load._counts(load.model_zone(spark, lake, LOAD_DATE), "table_name", "row_count")


def staging_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the gold tables twice; the second load replaces the first."""
    lake = _lake(spark, "staging")
    load.land(spark, read_sources(spark, folder), lake, LOAD_DATE)
    load.clean_zone(spark, lake, LOAD_DATE)
    gold = load.model_zone(spark, lake, LOAD_DATE)
    stage(spark, gold, lake)
    staged = stage(spark, gold, lake)
    return load._counts(staged, "table_name", "rows_loaded")


def warehouse_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge one date's staging twice into an empty warehouse."""
    lake = _lake(spark, "merge")
    load.land(spark, read_sources(spark, folder), lake, LOAD_DATE)
    load.clean_zone(spark, lake, LOAD_DATE)
    gold = load.model_zone(spark, lake, LOAD_DATE)
    warehouse = Warehouse(spark, f"{lake}/warehouse")
    after = []
    for _ in range(2):
        load.merge_and_publish(spark, lake, stage(spark, gold, lake))
        counts = load._counts(warehouse.tables(), "table_name", "rows").collect()
        after.append({r["table_name"]: r["rows"] for r in counts})
    rows = [(t, after[0][t], after[1][t]) for t in WAREHOUSE_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_after_first bigint, "
                                       "rows_after_second bigint")


def daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily load for 2025-01-01; returns the load gate's failed rules."""
    lake = _lake(spark, "daily")
    result = load.run_daily_load(spark, read_sources(spark, folder), lake, LOAD_DATE)
    return spark.createDataFrame(
        [(r["table_name"], r["rule"], r["column_name"], r["unexpected_count"])
         for r in result.failed_rules],
        "table_name string, rule string, column_name string, unexpected_count bigint")


def rerun_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a run after cleaning, rerun the date, and count what each zone holds."""
    lake = _lake(spark, "rerun")
    sources = read_sources(spark, folder)
    load.run_daily_load(spark, sources, lake, LOAD_DATE, stop_after="clean")
    load.run_daily_load(spark, sources, lake, LOAD_DATE)
    return load.zone_counts(spark, lake, LOAD_DATE)


def quarantine_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load a day with its bad rows set aside; returns these rows' keys and what is wrong with them."""
    lake = _lake(spark, "quarantine")
    load.run_daily_load(spark, read_sources(spark, folder), lake, LOAD_DATE, quarantine=True, fail_loudly=True)
    return quarantine.reasons(spark, lake, LOAD_DATE)


def _two_days(spark: SparkSession, folder: str, purpose: str) -> str:
    """Load two consecutive days, with gates reported only, into a lake."""
    lake = _lake(spark, purpose)
    for load_date, read in ((LOAD_DATE, read_sources), (NEXT_DATE, read_next_day_sources)):
        load.run_daily_load(spark, read(spark, folder), lake, load_date, enforce_gates=False)
    return lake


def two_day_load(spark: SparkSession, folder: str) -> DataFrame:
    """The fact after the second of two daily loads."""
    return Warehouse(spark, f"{_two_days(spark, folder, 'two-day')}/warehouse").table("fact_order_items")


def warehouse_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows that the second of two daily loads added to the warehouse or removed from it."""
    warehouse = Warehouse(spark, f"{_two_days(spark, folder, 'change-feed')}/warehouse")
    return warehouse.changes("fact_order_items", *warehouse.versions())


def load_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of each stage of two consecutive daily loads, from the log that both write."""
    lake = _two_days(spark, folder, "run-log")
    return load.read_run_log(spark, lake).where("stage <> 'modelled'")


def backfill_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the base extract, then reload the orders of December 2024 from the next day's snapshot."""
    warehouse = Warehouse(spark, f"{_lake(spark, 'backfill')}/warehouse")
    warehouse.publish(star_from_folder(spark, folder).as_dict())
    load.backfill(warehouse, next_day_star_from_folder(spark, folder).as_dict(), "2024-12-01", "2024-12-31")
    return warehouse.table("fact_order_items")


def order_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that lost or doubled units between the source and the warehouse after two loads."""
    sources = read_next_day_sources(spark, folder)
    return audits.unreconciled_orders(sources.orders, sources.order_items, two_day_load(spark, folder))


# -- merges of day 1 and day 2 in memory --------------------------------------

def _merge(table: str, target: DataFrame, source: DataFrame) -> DataFrame:
    keys, update, scope = MERGE_RULES[table]
    return upsert(target.select(*gold_columns(table)), source.select(*gold_columns(table)),
                  keys, update, scope, check=False)


def merge_fact_order_items(spark: SparkSession, folder: str) -> DataFrame:
    day1 = star_from_folder(spark, folder).fact_order_items
    day2 = next_day_star_from_folder(spark, folder).fact_order_items
    return _merge("fact_order_items", day1, day2)


def merge_fact_out_of_scope(spark: SparkSession, folder: str) -> DataFrame:
    fact = star_from_folder(spark, folder).fact_order_items
    return _merge("fact_order_items", fact, fact)


def merge_fact_by_product_id(spark: SparkSession, folder: str) -> DataFrame:
    """Match on (order_id, product_id) and update every column."""
    one, two = star_from_folder(spark, folder), next_day_star_from_folder(spark, folder)
    target = modeling.fact_product_ids(one.fact_order_items, one.dim_products)
    source = modeling.fact_product_ids(two.fact_order_items, two.dim_products)
    columns = gold_columns("fact_order_items") + ["product_id"]
    merged = upsert(target.select(*columns), source.select(*columns), ["order_id", "product_id"],
                    update_columns=[c for c in columns if c not in ("order_id", "product_id")], check=False)
    return merged.select(*gold_columns("fact_order_items"))


def merge_dim_products(spark: SparkSession, folder: str) -> DataFrame:
    one, two = read_sources(spark, folder), read_next_day_sources(spark, folder)
    return _merge("dim_products", modeling.dim_products(clean(one).products),
                  modeling.dim_products(clean(two).products))


def merge_dim_users(spark: SparkSession, folder: str) -> DataFrame:
    one, two = read_sources(spark, folder), read_next_day_sources(spark, folder)
    return _merge("dim_users", modeling.dim_users(clean(one).users),
                  modeling.dim_users(clean(two).users))


def merge_dim_distributions(spark: SparkSession, folder: str) -> DataFrame:
    dims = model(clean(read_sources(spark, folder))).dim_distributions
    return _merge("dim_distributions", dims, dims)


def partitioned_fact_write(spark: SparkSession, folder: str) -> DataFrame:
    path = new_run_folder(spark, "fact-by-day") + "/fact_order_items"
    fact = star_from_folder(spark, folder).fact_order_items
    write_partitioned_fact(fact, path)
    return spark.read.parquet(path).select(*gold_columns("fact_order_items"))


def partitioned_fact_range_read(spark: SparkSession, folder: str) -> DataFrame:
    path = new_run_folder(spark, "fact-range") + "/fact_order_items"
    write_partitioned_fact(star_from_folder(spark, folder).fact_order_items, path)
    return read_fact_range(spark, path, "2024-12-01", "2024-12-31")
