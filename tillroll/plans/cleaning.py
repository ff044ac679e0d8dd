"""Bronze to silver: clean, type and deduplicate the five source tables.

Each function takes raw DataFrames with the source columns and returns the
cleaned table with the silver columns of ``tillroll.schemas.SILVER_FIELDS``.
Survivors are chosen by explicit orderings (NULLs last, text by code point),
so the result is the same however the input is ordered or partitioned.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from tillroll.functions.dates import utc_date
from tillroll.operators.dedupe import survivor

ITEM_KEYS = ["order_id", "product_id"]
# Order in which duplicate item rows compete; the smallest wins.
ITEM_SURVIVOR_ORDER = ["id", "user_id", "status", "created_at", "shipped_at",
                       "delivered_at", "returned_at", "sale_price"]
PRODUCT_SURVIVOR_ORDER = ["cost", "category", "name", "brand", "department", "sku",
                          "distribution_center_id"]
USER_SURVIVOR_ORDER = ["first_name", "last_name", "email", "age", "gender", "state",
                       "street_address", "postal_code", "city", "country", "latitude",
                       "longitude", "traffic_source", "created_at", "user_geom"]
CENTER_SURVIVOR_ORDER = ["name", "latitude", "longitude"]


def clean_orders(orders: DataFrame) -> DataFrame:
    """One dated row per order id: ``(order_id, created_at DATE)``.

    Rows without an id or a date are dropped first, so an undated duplicate
    never hides a dated one; of several dates the earliest wins. Legacy and
    future-dated orders are kept.
    """
    dated = orders.where(F.col("order_id").isNotNull() & F.col("created_at").isNotNull())
    return (dated.groupBy("order_id")
            .agg(F.min("created_at").alias("created_at"))
            .select("order_id", utc_date("created_at").alias("created_at")))


def landed_items(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Items whose order was extracted: a semi join on non-NULL order ids.

    A repeated order id does not repeat items; NULL never matches.
    """
    order_ids = orders.select("order_id").where(F.col("order_id").isNotNull())
    return order_items.join(order_ids, "order_id", "left_semi").select(*order_items.columns)


def orders_not_extracted(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """``(order_id)`` of items whose order is missing from the extract."""
    return (order_items.select("order_id").where("order_id is not null")
            .join(orders.select("order_id"), "order_id", "left_anti").distinct())


def unit_count() -> Column:
    """Units on a line: distinct item ids, each NULL-id row counting one."""
    return (F.count_distinct("id") + F.count_if(F.col("id").isNull())).cast("int")


def _item_lines(order_items: DataFrame, count_units: bool) -> DataFrame:
    keyed = order_items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    carry = ["user_id", "status", "shipped_at", "delivered_at", "returned_at", "sale_price"]
    extra = [unit_count().alias("item_quantity")] if count_units else []
    lines = survivor(keyed, ITEM_KEYS, ITEM_SURVIVOR_ORDER,
                     columns=["id", "created_at"] + carry, extra_aggs=extra)
    if not count_units:
        # Counting after deduplication sees one row per line.
        lines = lines.withColumn("item_quantity", F.lit(1).cast("int"))
    return lines


def clean_order_items(order_items: DataFrame, clean_orders_df: DataFrame,
                      count_units: bool = True) -> DataFrame:
    """One row per ``(order_id, product_id)`` with its unit count.

    ``item_quantity`` counts distinct item ids on the line; with
    ``count_units=False`` duplicates are removed before counting, so every
    line has quantity 1 and extra units are lost. The line's ``created_at``
    is its order's date from ``clean_orders_df`` (NULL when the order is
    unknown); the item's own creation time is discarded.
    """
    lines = _item_lines(order_items, count_units)
    typed = lines.select(
        "order_id", "product_id", "user_id", "status",
        utc_date("shipped_at").alias("shipped_at"),
        utc_date("delivered_at").alias("delivered_at"),
        utc_date("returned_at").alias("returned_at"),
        "sale_price", "item_quantity")
    dated = typed.join(clean_orders_df, "order_id", "left")
    return dated.select("order_id", "product_id", "user_id", "status", "shipped_at",
                        "delivered_at", "returned_at", "sale_price",
                        F.col("created_at").cast("date").alias("created_at"), "item_quantity")


def clean_products(products: DataFrame) -> DataFrame:
    """One row per product id; the retail price is dropped."""
    renamed = (products.withColumnRenamed("id", "product_id")
               .where(F.col("product_id").isNotNull()))
    return survivor(renamed, ["product_id"], PRODUCT_SURVIVOR_ORDER,
                    columns=PRODUCT_SURVIVOR_ORDER)


def clean_users(users: DataFrame, pick: Callable[..., DataFrame] = survivor) -> DataFrame:
    """One row per user id, with ``username`` from first and last name.

    A NULL name part is skipped with its blank; names are not trimmed. Values
    are not validated here: that is the load gate's job. ``pick`` chooses the row of
    each id: ``survivor``, or ``survivor_of_repeated`` to move less of a large table.
    """
    keyed = users.where(F.col("id").isNotNull())
    best = pick(keyed, ["id"], USER_SURVIVOR_ORDER, columns=USER_SURVIVOR_ORDER)
    return best.select(
        F.col("id").alias("user_id"), "email", "age", "gender", "state", "street_address",
        "postal_code", "city", "country", "latitude", "longitude", "traffic_source",
        "created_at", F.concat_ws(" ", "first_name", "last_name").alias("username"))


def clean_distribution_centers(centers: DataFrame) -> DataFrame:
    """One row per centre id; the geometry is dropped."""
    keyed = (centers.withColumnRenamed("id", "distribution_center_id")
             .where(F.col("distribution_center_id").isNotNull()))
    return survivor(keyed, ["distribution_center_id"], CENTER_SURVIVOR_ORDER,
                    columns=CENTER_SURVIVOR_ORDER)


def multi_unit_lines(clean_items: DataFrame) -> DataFrame:
    """Cleaned lines holding more than one unit, which the cleaning job logs."""
    return (clean_items.where(F.col("item_quantity") > 1)
            .select("order_id", "product_id", "item_quantity"))
