"""Wiring of the in-memory pipeline: sources to silver to the star schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import cleaning, modeling
from tillroll.plans.modeling import Star
from tillroll.sources.tables import Sources, read_next_day_sources, read_sources


@dataclass(frozen=True)
class Silver:
    """Cleaned tables of one load. ``orders`` feeds the items' order date and
    is not written to the silver zone."""

    orders: DataFrame
    order_items: DataFrame
    products: DataFrame
    users: DataFrame
    distribution_centers: DataFrame

    def written_tables(self) -> dict[str, DataFrame]:
        return {"order_items": self.order_items, "products": self.products,
                "users": self.users, "distribution_centers": self.distribution_centers}


def clean(sources: Sources, landed_only: bool = False, count_units: bool = True) -> Silver:
    """Clean all five tables.

    With ``landed_only`` the items are first restricted to orders present in
    the orders extract, as the daily load lands them.
    """
    orders = cleaning.clean_orders(sources.orders)
    items = sources.order_items
    if landed_only:
        items = cleaning.landed_items(items, sources.orders)
    return Silver(
        orders=orders,
        order_items=cleaning.clean_order_items(items, orders, count_units=count_units),
        products=cleaning.clean_products(sources.products),
        users=cleaning.clean_users(sources.users),
        distribution_centers=cleaning.clean_distribution_centers(sources.distribution_centers),
    )


def model(silver: Silver) -> Star:
    """Build the four gold tables from silver."""
    return Star(
        fact_order_items=modeling.fact_order_items(
            silver.order_items, silver.products, silver.users, silver.distribution_centers),
        dim_products=modeling.dim_products(silver.products),
        dim_users=modeling.dim_users(silver.users),
        dim_distributions=modeling.dim_distributions(silver.distribution_centers),
    )


def star_from_folder(spark: SparkSession, folder: str) -> Star:
    """Star schema of the base extract in ``folder``, computed in one plan."""
    return model(clean(read_sources(spark, folder)))


def next_day_star_from_folder(spark: SparkSession, folder: str) -> Star:
    """Star schema of the second day's snapshot (base updated by changes)."""
    return model(clean(read_next_day_sources(spark, folder)))
