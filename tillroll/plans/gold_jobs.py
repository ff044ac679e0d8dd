"""Modelling jobs over a source extract folder: dimensions, fact and key audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillroll.functions.money import MONEY, as_money
from tillroll.plans import cleaning, modeling
from tillroll.plans.pipeline import clean, model, star_from_folder
from tillroll.sources.tables import read_next_day_sources, read_source, read_sources


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.dim_products(cleaning.clean_products(read_source(spark, folder, "products")))


def dim_users(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.dim_users(cleaning.clean_users(read_source(spark, folder, "users")))


def dim_distributions(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.dim_distributions(
        cleaning.clean_distribution_centers(read_source(spark, folder, "distribution_centers")))


def fact_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return star_from_folder(spark, folder).fact_order_items


def unmatched_keys(fact: DataFrame) -> DataFrame:
    """Lines whose product, user, centre or date key is missing, with revenue.

    One pass over the fact; the four counts are unpivoted afterwards.
    """
    checks = {"product": F.col("product_key").isNull(), "user": F.col("user_key").isNull(),
              "centre": F.col("distribution_center_key").isNull(),
              "date": F.col("created_at").isNull()}
    aggs = []
    for name, missing in checks.items():
        aggs.append(F.count_if(missing).alias(f"{name}_lines"))
        aggs.append(F.sum(F.when(missing, as_money("total_sale_price"))).alias(f"{name}_revenue"))
    totals = fact.agg(*aggs)
    entries = [F.struct(F.lit(name).alias("dimension"),
                        F.col(f"{name}_lines").cast("bigint").alias("lines"),
                        F.coalesce(F.col(f"{name}_revenue"), F.lit(0)).cast(MONEY).alias("revenue"))
               for name in checks]
    return totals.select(F.inline(F.array(*entries)))


def fact_unmatched_keys(spark: SparkSession, folder: str) -> DataFrame:
    return unmatched_keys(star_from_folder(spark, folder).fact_order_items)


def null_safe_hash_keys(spark: SparkSession, folder: str) -> DataFrame:
    silver = clean(read_sources(spark, folder))
    return modeling.safe_keys(silver.products, silver.users, silver.distribution_centers)


def versions(day1: DataFrame, day2: DataFrame, first_day: str, second_day: str) -> DataFrame:
    """Every (product_id, product_key) of two loads: when first seen, and
    whether the key is still current on the second day."""
    one = day1.select("product_id", "product_key").distinct().withColumn("_d1", F.lit(True))
    two = day2.select("product_id", "product_key").distinct().withColumn("_d2", F.lit(True))
    both = one.join(two, ["product_id", "product_key"], "full_outer")
    return both.where(F.col("product_id").isNotNull()).select(
        "product_id", "product_key",
        F.when(F.col("_d1"), F.lit(first_day)).otherwise(F.lit(second_day)).cast("date")
        .alias("first_seen"),
        F.coalesce(F.col("_d2"), F.lit(False)).alias("current"))


def product_versions(spark: SparkSession, folder: str) -> DataFrame:
    day1 = modeling.dim_products(cleaning.clean_products(read_source(spark, folder, "products")))
    day2 = modeling.dim_products(
        cleaning.clean_products(read_next_day_sources(spark, folder).products))
    return versions(day1, day2, "2025-01-01", "2025-01-02")


def measure_checks(fact: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Checks of the computed measures and the grain that the load gate skips."""
    def differs(actual: str, expected) -> F.Column:
        a, e = F.col(actual), expected
        both_null = a.isNull() & e.isNull()
        close = F.abs(a - e) <= rel_tol * F.greatest(F.abs(a), F.abs(e))
        return ~(both_null | (a.isNotNull() & e.isNotNull() & close))

    measures = fact.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(differs("total_cost", F.col("cost") * F.col("item_quantity"))).alias("total_cost"),
        F.count_if(differs("total_sale_price", F.col("sale_price") * F.col("item_quantity")))
        .alias("total_sale_price"),
        F.count_if(differs("profit", F.col("total_sale_price") - F.col("total_cost"))).alias("profit"),
        F.count_if(F.col("profit") < 0).alias("negative_profit"),
        F.count_if(F.col("sale_price") == 0).alias("zero_price"))
    names = ["total_cost", "total_sale_price", "profit", "negative_profit", "zero_price"]
    rows = measures.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col("rows").alias("element_count"),
                 F.col(n).cast("bigint").alias("unexpected_count")) for n in names])))
    grain_rows = fact.groupBy("order_id", "product_key").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.col("product_key").isNotNull()).alias("_keyed"))
    grain_report = grain_rows.agg(
        F.lit("grain").alias("check_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("element_count"),
        F.coalesce(F.sum(F.when(F.col("_keyed") & (F.col("_n") > 1), F.col("_n"))), F.lit(0))
        .cast("bigint").alias("unexpected_count"))
    return rows.unionByName(grain_report)


def fact_measure_check(spark: SparkSession, folder: str) -> DataFrame:
    return measure_checks(star_from_folder(spark, folder).fact_order_items)
