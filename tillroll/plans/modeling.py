"""Silver to gold: content-hash keys, three dimensions and the order-line fact."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from tillroll.functions.dates import date_key
from tillroll.functions.hashing import content_hash, null_safe_hash
from tillroll.schemas import GOLD_FIELDS, SILVER_FIELDS

# Columns hashed into each key, in silver file order.
PRODUCT_KEY_COLUMNS = [name for name, _ in SILVER_FIELDS["products"]]
USER_KEY_COLUMNS = [name for name, _ in SILVER_FIELDS["users"]]
CENTER_KEY_COLUMNS = [name for name, _ in SILVER_FIELDS["distribution_centers"]]


def _gold_columns(table: str) -> list[str]:
    return [name for name, _ in GOLD_FIELDS[table]]


def keyed_products(clean_products_df: DataFrame) -> DataFrame:
    """Clean products plus ``product_key``, before cost and centre are dropped."""
    return clean_products_df.withColumn(
        "product_key", content_hash(clean_products_df, PRODUCT_KEY_COLUMNS))


def dim_products(clean_products_df: DataFrame) -> DataFrame:
    """Product dimension: key over all eight columns, then cost and centre id dropped."""
    return keyed_products(clean_products_df).select(*_gold_columns("dim_products"))


def keyed_users(clean_users_df: DataFrame) -> DataFrame:
    """Clean users plus ``user_key``; ``created_at`` feeds the key and stays."""
    return clean_users_df.withColumn("user_key", content_hash(clean_users_df, USER_KEY_COLUMNS))


def dim_users(clean_users_df: DataFrame) -> DataFrame:
    """User dimension projected to the 14 warehouse columns."""
    return keyed_users(clean_users_df).select(*_gold_columns("dim_users"))


def dim_distributions(clean_centers_df: DataFrame) -> DataFrame:
    """Distribution-centre dimension."""
    keyed = clean_centers_df.withColumn(
        "distribution_center_key", content_hash(clean_centers_df, CENTER_KEY_COLUMNS))
    return keyed.select(*_gold_columns("dim_distributions"))


def fact_order_items(clean_items: DataFrame, clean_products_df: DataFrame,
                     clean_users_df: DataFrame, clean_centers_df: DataFrame) -> DataFrame:
    """Order-line fact: ids swapped for keys, date keys, cost, revenue, profit.

    Lookups are left joins on unique keys, so they never add or drop lines.
    Catalyst chooses broadcast or sort-merge per lookup from size estimates,
    and adaptive execution re-checks with measured sizes and splits skewed
    partitions (a popular product). Users, the largest, come first: the lines are
    moved to them without any keys. The user's key goes on as bytes, half as long.
    """
    products = keyed_products(clean_products_df).select(
        "product_id", "product_key", "cost", "distribution_center_id")
    users = keyed_users(clean_users_df).select("user_id", F.unhex("user_key").alias("user_key"))
    centers = dim_distributions(clean_centers_df).select(
        "distribution_center_id", "distribution_center_key")
    joined = (clean_items
              .join(users, "user_id", "left")
              .join(products, "product_id", "left")
              .join(centers, "distribution_center_id", "left"))
    total_cost = F.col("cost") * F.col("item_quantity")
    total_sale = F.col("sale_price") * F.col("item_quantity")
    return joined.select(
        "order_id", "product_key", F.lower(F.hex("user_key")).alias("user_key"), "distribution_center_key", "status",
        date_key("created_at").alias("created_at"),
        date_key("shipped_at").alias("shipped_at"),
        date_key("delivered_at").alias("delivered_at"),
        date_key("returned_at").alias("returned_at"),
        "cost", "item_quantity", "sale_price",
        total_cost.alias("total_cost"),
        total_sale.alias("total_sale_price"),
        (total_sale - total_cost).alias("profit"),
        F.col("created_at").alias("created_at_partition"))


def fact_product_ids(fact: DataFrame, dim_products_df: DataFrame) -> DataFrame:
    """The fact with ``product_id`` found through ``product_key``."""
    return fact.join(dim_products_df.select("product_key", "product_id"), "product_key", "left")


def safe_keys(clean_products_df: DataFrame, clean_users_df: DataFrame,
              clean_centers_df: DataFrame) -> DataFrame:
    """Collision-free keys of the three dimensions, one row per dimension row."""
    products = clean_products_df.select(
        F.lit("products").alias("dimension"), F.col("product_id").alias("natural_id"),
        null_safe_hash(clean_products_df, PRODUCT_KEY_COLUMNS).alias("safe_key"))
    users = clean_users_df.select(
        F.lit("users").alias("dimension"), F.col("user_id").alias("natural_id"),
        null_safe_hash(clean_users_df, USER_KEY_COLUMNS).alias("safe_key"))
    centers = clean_centers_df.select(
        F.lit("centres").alias("dimension"), F.col("distribution_center_id").alias("natural_id"),
        null_safe_hash(clean_centers_df, CENTER_KEY_COLUMNS).alias("safe_key"))
    return products.unionByName(users).unionByName(centers)


@dataclass(frozen=True)
class Star:
    """The four gold tables of one load."""

    fact_order_items: DataFrame
    dim_products: DataFrame
    dim_users: DataFrame
    dim_distributions: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {"fact_order_items": self.fact_order_items, "dim_products": self.dim_products,
                "dim_users": self.dim_users, "dim_distributions": self.dim_distributions}
