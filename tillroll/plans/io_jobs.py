"""Jobs that exercise the lake's sources and sinks on the shop's tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tillroll.functions.hashing import value_text
from tillroll.plans import cleaning
from tillroll.schemas import SOURCE_FIELDS
from tillroll.session import new_run_folder
from tillroll.sources import zones
from tillroll.sources.tables import SOURCE_TABLES, read_changes, read_source


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Land products as headered CSV in a fresh folder and read them back by schema."""
    path = new_run_folder(spark, "csv-round-trip") + "/products.csv"
    fields = SOURCE_FIELDS["products"]
    zones.write_csv(read_source(spark, folder, "products").select(*[n for n, _ in fields]), path)
    return zones.read_csv(spark, path, fields)


def parquet_zone_union(spark: SparkSession, folder: str) -> DataFrame:
    """Write users and user_changes as two parts of one table folder, read it whole."""
    root = new_run_folder(spark, "zone-union")
    path = zones.table_path(root, zones.CLEAN, "2025-01-02", "users")
    read_source(spark, folder, "users").write.mode("overwrite").parquet(path)
    read_changes(spark, folder, "users").write.mode("append").parquet(path)
    return zones.read_parquet(spark, path)


def source_sample(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The ``n`` smallest rows of each source table, as '|'-joined text.

    ``orderBy().limit()`` plans as a per-partition top-n and a merge of
    those, so no table is sorted or moved whole.
    """
    parts = []
    for table in SOURCE_TABLES:
        df = read_source(spark, folder, table)
        order = [F.col(c).asc_nulls_last() for c in df.columns]
        sample = df.orderBy(*order).limit(n)
        text = F.concat_ws("|", *[F.coalesce(value_text(df, c), F.lit("")) for c in df.columns])
        ranked = sample.select(
            F.lit(table).alias("table_name"),
            F.row_number().over(Window.orderBy(*order)).cast("int").alias("row_no"),
            text.alias("row_text"))
        parts.append(ranked)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def daily_extract(orders: DataFrame, items: DataFrame, load_date: dt.date) -> DataFrame:
    """Items of the orders created on ``load_date`` (UTC), repeats kept.

    The half-open range filter on ``created_at`` is pushed to the scan.
    """
    start = dt.datetime.combine(load_date, dt.time(), tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    day_orders = orders.where((F.col("created_at") >= F.lit(start)) & (F.col("created_at") < F.lit(end)))
    return cleaning.landed_items(items, day_orders)


def extract_daily_orders(spark: SparkSession, folder: str) -> DataFrame:
    return daily_extract(read_changes(spark, folder, "orders"),
                         read_changes(spark, folder, "order_items"), dt.date(2025, 1, 1))


def extract_order_items_for_orders(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.landed_items(read_source(spark, folder, "order_items"),
                                 read_source(spark, folder, "orders"))
