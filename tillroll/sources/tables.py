"""Source tables of the shop, read from a folder of Parquet files.

A folder holds one ``<file>.parquet`` per table. The base extract uses the
file names in ``SOURCE_FILES``; the next day's extract, which carries only
changed and new rows, uses ``CHANGE_FILES``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import new_run_folder

SOURCE_TABLES = ["orders", "order_items", "products", "users", "distribution_centers"]

# File that holds each source table in an extract folder.
SOURCE_FILES = {
    "orders": "shop_orders",
    "order_items": "order_items",
    "products": "products",
    "users": "users",
    "distribution_centers": "distribution_centers",
}

# File that holds the next day's changed and new rows of each table.
CHANGE_FILES = {
    "orders": "order_changes",
    "order_items": "order_item_changes",
    "products": "product_changes",
    "users": "user_changes",
}

# Natural id of each source table.
SOURCE_IDS = {
    "orders": "order_id",
    "order_items": "id",
    "products": "id",
    "users": "id",
    "distribution_centers": "id",
}


def read_table(spark: SparkSession, folder: str, file_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{file_name}.parquet")


def read_source(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One base source table, by its logical name."""
    return read_table(spark, folder, SOURCE_FILES[table])


def read_changes(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The next day's extract of one table."""
    return read_table(spark, folder, CHANGE_FILES[table])


@dataclass(frozen=True)
class Sources:
    """The five source tables of one load date."""

    orders: DataFrame
    order_items: DataFrame
    products: DataFrame
    users: DataFrame
    distribution_centers: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in SOURCE_TABLES}


def read_sources(spark: SparkSession, folder: str) -> Sources:
    """The base extract: the full snapshot at the first cut-off."""
    return Sources(**{t: read_source(spark, folder, t) for t in SOURCE_TABLES})


def apply_changes(base: DataFrame, changes: DataFrame, id_column: str) -> DataFrame:
    """Snapshot after a change extract: base rows whose id is absent from the
    changes, plus every change row. Base rows with a NULL id are kept.

    The changed ids are stored first, so that Spark knows how few they are and
    need not move the base table to find them in it."""
    path = new_run_folder(base.sparkSession, "changed-ids")
    changes.select(id_column).where(changes[id_column].isNotNull()).write.parquet(path, compression="zstd")
    return base.join(base.sparkSession.read.parquet(path), id_column, "left_anti").unionByName(changes)


def read_next_day_sources(spark: SparkSession, folder: str) -> Sources:
    """Snapshot of the second day: base tables updated by the change files.

    Distribution centres have no change file and carry over unchanged.
    """
    tables = {}
    for table in SOURCE_TABLES:
        base = read_source(spark, folder, table)
        if table in CHANGE_FILES:
            base = apply_changes(base, read_changes(spark, folder, table), SOURCE_IDS[table])
        tables[table] = base
    return Sources(**tables)
