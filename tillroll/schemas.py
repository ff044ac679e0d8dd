"""Declared schemas of every zone, as ``(name, Spark SQL type)`` field lists.

Column order matters: CSV binds by position, hash keys follow file order and
the warehouse tables are written in this order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

Fields = list[tuple[str, str]]

# Source tables as the shop's systems deliver them (the bronze zone).
SOURCE_FIELDS: dict[str, Fields] = {
    "orders": [
        ("order_id", "bigint"), ("user_id", "bigint"), ("status", "string"),
        ("gender", "string"), ("created_at", "timestamp"), ("returned_at", "timestamp"),
        ("shipped_at", "timestamp"), ("delivered_at", "timestamp"), ("num_of_item", "int"),
    ],
    "order_items": [
        ("id", "bigint"), ("order_id", "bigint"), ("user_id", "bigint"),
        ("product_id", "bigint"), ("inventory_item_id", "bigint"), ("status", "string"),
        ("created_at", "timestamp"), ("shipped_at", "timestamp"),
        ("delivered_at", "timestamp"), ("returned_at", "timestamp"), ("sale_price", "double"),
    ],
    "products": [
        ("id", "bigint"), ("cost", "double"), ("category", "string"), ("name", "string"),
        ("brand", "string"), ("retail_price", "double"), ("department", "string"),
        ("sku", "string"), ("distribution_center_id", "bigint"),
    ],
    "users": [
        ("id", "bigint"), ("first_name", "string"), ("last_name", "string"),
        ("email", "string"), ("age", "int"), ("gender", "string"), ("state", "string"),
        ("street_address", "string"), ("postal_code", "string"), ("city", "string"),
        ("country", "string"), ("latitude", "double"), ("longitude", "double"),
        ("traffic_source", "string"), ("created_at", "timestamp"), ("user_geom", "string"),
    ],
    "distribution_centers": [
        ("id", "bigint"), ("name", "string"), ("latitude", "double"),
        ("longitude", "double"), ("distribution_center_geom", "string"),
    ],
}

# Cleaned tables (the silver zone), in file order.
SILVER_FIELDS: dict[str, Fields] = {
    "order_items": [
        ("order_id", "bigint"), ("product_id", "bigint"), ("user_id", "bigint"),
        ("status", "string"), ("shipped_at", "date"), ("delivered_at", "date"),
        ("returned_at", "date"), ("sale_price", "double"), ("created_at", "date"),
        ("item_quantity", "int"),
    ],
    "products": [
        ("product_id", "bigint"), ("cost", "double"), ("category", "string"),
        ("name", "string"), ("brand", "string"), ("department", "string"),
        ("sku", "string"), ("distribution_center_id", "bigint"),
    ],
    "users": [
        ("user_id", "bigint"), ("email", "string"), ("age", "int"), ("gender", "string"),
        ("state", "string"), ("street_address", "string"), ("postal_code", "string"),
        ("city", "string"), ("country", "string"), ("latitude", "double"),
        ("longitude", "double"), ("traffic_source", "string"),
        ("created_at", "timestamp"), ("username", "string"),
    ],
    "distribution_centers": [
        ("distribution_center_id", "bigint"), ("name", "string"),
        ("latitude", "double"), ("longitude", "double"),
    ],
}

# Modelled tables (the gold zone and the warehouse).
GOLD_FIELDS: dict[str, Fields] = {
    "fact_order_items": [
        ("order_id", "bigint"), ("product_key", "string"), ("user_key", "string"),
        ("distribution_center_key", "string"), ("status", "string"),
        ("created_at", "int"), ("shipped_at", "int"), ("delivered_at", "int"),
        ("returned_at", "int"), ("cost", "double"), ("item_quantity", "int"),
        ("sale_price", "double"), ("total_cost", "double"),
        ("total_sale_price", "double"), ("profit", "double"),
        ("created_at_partition", "date"),
    ],
    "dim_products": [
        ("product_key", "string"), ("product_id", "bigint"), ("category", "string"),
        ("name", "string"), ("brand", "string"), ("department", "string"), ("sku", "string"),
    ],
    "dim_users": [
        ("user_key", "string"), ("user_id", "bigint"), ("username", "string"),
        ("email", "string"), ("age", "int"), ("gender", "string"), ("state", "string"),
        ("street_address", "string"), ("postal_code", "string"), ("city", "string"),
        ("country", "string"), ("latitude", "double"), ("longitude", "double"),
        ("traffic_source", "string"),
    ],
    "dim_distributions": [
        ("distribution_center_key", "string"), ("distribution_center_id", "bigint"),
        ("name", "string"), ("latitude", "double"), ("longitude", "double"),
    ],
}

# The column that the fact is partitioned by.
FACT_PARTITION_COLUMN = "created_at_partition"


def struct_from_fields(fields: Fields) -> StructType:
    """Build a nullable ``StructType`` from ``(name, type)`` pairs."""
    return StructType([StructField(name, _parse_datatype_string(kind), True)
                       for name, kind in fields])


def conform(df: DataFrame, fields: Fields) -> DataFrame:
    """Pick columns by name in declared order and cast each to its declared type.

    Extra columns are dropped; a missing column is an error.
    """
    missing = [name for name, _ in fields if name not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; have {df.columns}")
    return df.select(*[F.col(name).cast(kind).alias(name) for name, kind in fields])
