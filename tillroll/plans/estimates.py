"""Approximate reports for quick previews of very large months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillroll.functions.dates import month_text
from tillroll.operators import sketches
from tillroll.plans.pipeline import star_from_folder

SAMPLE_FRACTION = 0.1
HEAVY_SHARE = 0.01


def monthly_distinct(fact: DataFrame) -> DataFrame:
    """Estimated distinct buyers and products per order month."""
    lines = fact.where(F.col("created_at_partition").isNotNull())
    return lines.groupBy(month_text("created_at_partition").alias("month")).agg(
        sketches.distinct_estimate("user_key").alias("buyers_estimate"),
        sketches.distinct_estimate("product_key").alias("products_estimate"))


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_distinct(star_from_folder(spark, folder).fact_order_items)


def category_price_quantiles(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile sale price per category (KLL sketch)."""
    lines = (fact.where(F.col("product_key").isNotNull() & F.col("sale_price").isNotNull())
             .join(dim_products.select("product_key", "category"), "product_key", "inner"))
    sketched = lines.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"), sketches.quantile_sketch("sale_price").alias("_sketch"))
    return sketched.select(
        "category", "lines",
        sketches.sketch_quantile(F.col("_sketch"), 0.5).alias("p50"),
        sketches.sketch_quantile(F.col("_sketch"), 0.9).alias("p90"),
        sketches.sketch_quantile(F.col("_sketch"), 0.99).alias("p99"))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    star = star_from_folder(spark, folder)
    return category_price_quantiles(star.fact_order_items, star.dim_products)


def top_unit_products(fact: DataFrame, dim_products: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Products holding at least ``share`` of all units sold."""
    lines = fact.join(dim_products.select("product_key", "product_id"), "product_key", "inner")
    return sketches.heavy_hitters(lines, "product_id", "item_quantity", share)


def heavy_hitter_products(spark: SparkSession, folder: str) -> DataFrame:
    star = star_from_folder(spark, folder)
    return top_unit_products(star.fact_order_items, star.dim_products)


def monthly_revenue_sample(fact: DataFrame, fraction: float = SAMPLE_FRACTION,
                           seed: int = 17) -> DataFrame:
    """Monthly revenue estimated from a Bernoulli sample of fact lines."""
    lines = fact.where(F.col("created_at_partition").isNotNull()
                       & F.col("total_sale_price").isNotNull())
    est = sketches.sampled_sums(lines, [month_text("created_at_partition").alias("month")],
                                "total_sale_price", fraction, seed)
    return est.select("month", F.col("sampled_lines").cast("bigint"),
                      F.col("estimate").cast("double").alias("revenue_estimate"),
                      F.col("std_error").cast("double"))


def sampled_revenue_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_revenue_sample(star_from_folder(spark, folder).fact_order_items)
