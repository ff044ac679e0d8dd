"""Reports for planners and finance: open units day by day, and sales with all subtotals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tillroll.functions.dates import key_to_date, month_text
from tillroll.functions.money import money_sum_or_zero
from tillroll.functions.text import canonical_status
from tillroll.plans.pipeline import star_from_folder
from tillroll.session import new_run_folder

BACKLOG_FROM, BACKLOG_TO = dt.date(2019, 1, 1), dt.date(2024, 12, 31)


def open_units(fact: DataFrame, dim_distributions: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Units that wait for shipment, and units on the way, for every day and distribution centre.

    A line waits from its order day until it is shipped, and is on the way until it is
    delivered; cancelled lines count for neither. Lines are never repeated for each day that
    they are open: each adds its units on the day a state begins and takes them off on the
    day it ends, and running totals over a centre's days give the rest. Lines without a
    centre have rows of their own, under NULL.
    """
    day = {c: key_to_date(c) for c in ("created_at", "shipped_at", "delivered_at")}
    units, none = F.col("item_quantity").cast("bigint"), F.lit(0).cast("bigint")

    def changes(start: Column, end: Column, waiting: Column, in_transit: Column) -> list[Column]:
        lasts = start.isNotNull() & (end.isNull() | (end > start))
        return [F.when(lasts, F.struct(F.greatest(start, F.lit(first)).alias("day"), waiting.alias("waiting"), in_transit.alias("in_transit"))),
                F.when(lasts & end.isNotNull(), F.struct(F.greatest(end, F.lit(first)).alias("day"), (-waiting).alias("waiting"),
                                                         (-in_transit).alias("in_transit")))]

    changed = (fact.where(F.coalesce(canonical_status("status") != "Cancelled", F.lit(True)))
               .select("distribution_center_key", F.explode(F.array(
                   *changes(day["created_at"], day["shipped_at"], units, none),
                   *changes(day["shipped_at"], day["delivered_at"], none, units))).alias("change"))
               .where(F.col("change.day") <= F.lit(last))
               .groupBy("distribution_center_key", "change.day").agg(F.sum("change.waiting").alias("waiting"),
                                                                     F.sum("change.in_transit").alias("in_transit")))
    centers = dim_distributions.select("distribution_center_key", "distribution_center_id")
    no_center = fact.sparkSession.range(1).select(F.lit(None).cast("bigint").alias("distribution_center_id"))
    every_day = (centers.select("distribution_center_id").union(no_center)
                 .select("distribution_center_id", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"),
                         none.alias("waiting"), none.alias("in_transit")))
    per_day = (changed.join(centers, "distribution_center_key", "left").select(*every_day.columns).union(every_day)
               .groupBy("day", "distribution_center_id").agg(F.sum("waiting").alias("waiting"), F.sum("in_transit").alias("in_transit")))
    so_far = Window.partitionBy("distribution_center_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select("day", "distribution_center_id", F.sum("waiting").over(so_far).alias("waiting_units"),
                          F.sum("in_transit").over(so_far).alias("in_transit_units"))


def fulfilment_backlog(spark: SparkSession, folder: str) -> DataFrame:
    star = star_from_folder(spark, folder)
    return open_units(star.fact_order_items, star.dim_distributions, BACKLOG_FROM, BACKLOG_TO)


LEVEL = ["time_level", "period", "product_level", "department", "category"]


def _at_every_level() -> Column:
    """One row for each of the nine levels that a row with year, month, department and category counts for."""
    none = F.lit(None).cast("string")
    times = [("all", F.lit("all")), ("year", F.col("year")), ("month", F.col("month"))]
    products = [("all", none, none), ("department", F.col("department"), none), ("category", F.col("department"), F.col("category"))]
    return F.inline(F.array(*[F.struct(*[value.alias(name) for name, value in zip(LEVEL, (F.lit(time), period, F.lit(product), *names))])
                              for time, period in times for product, *names in products]))


def _distinct_at_every_level(lines: DataFrame, who: str) -> DataFrame:
    """How many different ``who`` each group has. Dealt by ``who`` first, so copies for the levels meet without moving."""
    return (lines.where(F.col(who).isNotNull()).select("year", "month", "department", "category", who).repartition(who)
            .select(who, _at_every_level()).distinct().groupBy(*LEVEL).agg(F.count("*").alias("found")))


def sales_with_subtotals(fact: DataFrame, dim_products: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Gross, cancelled, returned and net sales at nine levels: all time, years and months, each
    for all products, departments and categories.

    ``time_level`` and ``product_level`` name the level of a row. Units and money add up from
    level to level, so they are summed per month and category first and only these sums are
    repeated for the levels. Orders and buyers don't add up, as one order can hold several
    categories; they are counted from lines that are worked out once and kept.
    """
    status = canonical_status("status")
    path = new_run_folder(fact.sparkSession, "sales-lines")
    money = ["gross", "cancelled", "returned"]
    (fact.where("created_at_partition is not null")
     .join(dim_products.select("product_key", "department", "category"), "product_key", "left")
     .join(dim_users.select("user_key", "user_id"), "user_key", "left")
     .select(F.date_format("created_at_partition", "yyyy").alias("year"), month_text("created_at_partition").alias("month"),
             "department", "category", "order_id", "user_id", F.col("item_quantity").alias("units"), F.col("total_sale_price").alias("gross"),
             *[F.when(status == kind, F.col("total_sale_price")).alias(kind.lower()) for kind in ("Cancelled", "Returned")])
     .write.parquet(path, compression="zstd"))
    lines = fact.sparkSession.read.parquet(path)
    sums = (lines.groupBy("year", "month", "department", "category")
            .agg(F.sum("units").alias("units"), *[money_sum_or_zero(c).alias(c) for c in money])
            .select(_at_every_level(), "units", *money))
    summed = (sums.unionByName(_distinct_at_every_level(lines, "order_id").withColumnRenamed("found", "orders"), allowMissingColumns=True)
              .unionByName(_distinct_at_every_level(lines, "user_id").withColumnRenamed("found", "buyers"), allowMissingColumns=True)
              .groupBy(*LEVEL).agg(F.sum("units").cast("bigint").alias("units"),
                                   *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("orders", "buyers")],
                                   *[money_sum_or_zero(c).alias(c) for c in money]))
    return summed.select(*LEVEL, "units", "orders", "buyers", *money,
                         (F.col("gross") - F.col("cancelled") - F.col("returned")).cast("decimal(18,2)").alias("net"))


def net_sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    star = star_from_folder(spark, folder)
    return sales_with_subtotals(star.fact_order_items, star.dim_products, star.dim_users)
