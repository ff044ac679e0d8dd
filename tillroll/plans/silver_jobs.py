"""Cleaning jobs over a source extract folder, one per silver table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillroll.plans import cleaning
from tillroll.plans.pipeline import clean
from tillroll.sources.tables import Sources, read_source, read_sources


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_orders(read_source(spark, folder, "orders"))


def _items(spark: SparkSession, folder: str, count_units: bool) -> DataFrame:
    orders = cleaning.clean_orders(read_source(spark, folder, "orders"))
    return cleaning.clean_order_items(read_source(spark, folder, "order_items"), orders,
                                      count_units=count_units)


def clean_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return _items(spark, folder, count_units=True)


def clean_order_items_unit_qty(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate before counting: every line has quantity 1."""
    return _items(spark, folder, count_units=False)


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_products(read_source(spark, folder, "products"))


def clean_users(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_users(read_source(spark, folder, "users"))


def clean_distribution_centers(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_distribution_centers(read_source(spark, folder, "distribution_centers"))


def multi_unit_lines(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.multi_unit_lines(_items(spark, folder, count_units=True))


def stage_counts(sources: dict[str, DataFrame]) -> DataFrame:
    """Row counts the load logs at each stage, as one Spark job."""
    orders, items = sources["orders"], sources["order_items"]
    landed = cleaning.landed_items(items, orders)

    def count(stage: str, table: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(stage).alias("stage"), F.lit(table).alias("table_name"), "row_count")

    parts = [count("raw", t, df) for t, df in sources.items()]
    parts.append(count("landed", "order_items", landed))
    pairs = (landed.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
             .select("order_id", "product_id").distinct())
    parts.append(count("grouped", "order_items", pairs))
    silver = clean(Sources(**sources), landed_only=True)
    parts.append(count("clean", "orders", silver.orders))
    for table, df in silver.written_tables().items():
        parts.append(count("clean", table, df))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("stage", "table_name", F.col("row_count").cast("bigint"))


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return stage_counts(read_sources(spark, folder).as_dict())
