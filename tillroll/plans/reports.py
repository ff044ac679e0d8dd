"""Sales reports over the star schema.

Each report has a DataFrame-level function taking the gold tables it needs,
and a job function ``(spark, folder)`` that builds the star from the source
extract in ``folder`` and runs the report. Reports aggregate as early as
possible (per day, per order, per buyer and month) so that shuffles carry
partial aggregates rather than order lines, and join the small results.
"""

from __future__ import annotations

import datetime as dt
import functools
import itertools
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tillroll.functions.dates import key_to_date, month_text, utc_date
from tillroll.functions.geo import EARTH_RADIUS_KM, haversine_km, sphere_cell
from tillroll.functions.money import MONEY, as_money, money_sum
from tillroll.functions.text import ORDER_STATUSES, canonical_status, status_rank
from tillroll.operators.ranking import with_positions
from tillroll.plans import cleaning
from tillroll.plans.calendar import build_dim_date
from tillroll.plans.pipeline import clean, model, star_from_folder
from tillroll.session import checkpoint_root, new_run_folder
from tillroll.sources.tables import read_source, read_sources

LOAD_CUTOFF = dt.date(2025, 1, 1)
# Width of grid cubes of which neighbours cover the whole unit sphere.
WHOLE_SPHERE = 2.0
# Centres that each user is compared with at once, about.
CENTERS_PER_LOOK = 1000


def _dated(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("created_at_partition").isNotNull())


def _with_products(fact: DataFrame, dim_products: DataFrame, columns: list[str]) -> DataFrame:
    """Fact lines with a known product, with the requested product columns."""
    return fact.join(dim_products.select("product_key", *columns), "product_key", "inner")


def _with_users(fact: DataFrame, dim_users: DataFrame, columns: list[str]) -> DataFrame:
    return fact.join(dim_users.select("user_key", *columns), "user_key", "inner")


# -- flagship ---------------------------------------------------------------

def quarter_category_profit(fact: DataFrame, dim_products: DataFrame,
                            calendar: DataFrame) -> DataFrame:
    """Units, revenue and profit per calendar quarter and product category.

    Lines are reduced to one row per (day, product) before the lookups, so
    the joins see at most one row per product and day.
    """
    per_day = (fact.where(F.col("product_key").isNotNull() & F.col("created_at").isNotNull())
               .groupBy("created_at", "product_key")
               .agg(F.sum("item_quantity").alias("units"),
                    F.sum(as_money("total_sale_price")).alias("revenue"),
                    F.sum(F.coalesce(as_money("total_cost"), F.lit(0).cast(MONEY))).alias("cost")))
    days = F.broadcast(calendar.select(F.col("date_key").alias("created_at"), "year_quarter"))
    joined = (per_day.join(days, "created_at", "inner")
              .join(dim_products.select("product_key", "category"), "product_key", "inner"))
    out = joined.groupBy("year_quarter", "category").agg(
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.sum("cost").alias("cost"))
    return out.select("year_quarter", "category", "units",
                      F.col("revenue").cast(MONEY).alias("revenue"),
                      (F.col("revenue") - F.col("cost")).cast(MONEY).alias("profit"))


def profit_by_quarter_category(spark: SparkSession, folder: str) -> DataFrame:
    star = star_from_folder(spark, folder)
    return quarter_category_profit(star.fact_order_items, star.dim_products, build_dim_date(spark))


# -- calendar and day based ---------------------------------------------------

def _per_day(fact: DataFrame) -> DataFrame:
    """One row per order day: orders, lines, units, revenue and profit."""
    per_order = (_dated(fact).groupBy("created_at_partition", "order_id")
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.sum("item_quantity").alias("units"),
                      F.sum(as_money("total_sale_price")).alias("revenue"),
                      F.sum(as_money("profit")).alias("profit")))
    return per_order.groupBy(F.col("created_at_partition").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("lines").alias("lines"),
        F.sum("units").alias("units"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.sum("profit").cast(MONEY).alias("profit"))


def daily_sales(fact: DataFrame) -> DataFrame:
    """Orders, lines, units, revenue and profit per order day."""
    days = _per_day(fact)
    return days.select("day", F.col("orders").cast("bigint"), F.col("lines").cast("bigint"),
                       F.col("units").cast("bigint"), "revenue", "profit")


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return daily_sales(star_from_folder(spark, folder).fact_order_items)


def weekend_weekday(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Lines, units and revenue on weekend and weekday order days per year."""
    per_day = (fact.where(F.col("created_at").isNotNull())
               .groupBy("created_at")
               .agg(F.count(F.lit(1)).alias("lines"),
                    F.sum("item_quantity").alias("units"),
                    F.sum(as_money("total_sale_price")).alias("revenue")))
    days = F.broadcast(calendar.select(F.col("date_key").alias("created_at"), "year", "is_weekend"))
    out = per_day.join(days, "created_at", "inner").groupBy("year", "is_weekend").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("lines").alias("lines"),
        F.sum("units").alias("units"),
        F.sum("revenue").cast(MONEY).alias("revenue"))
    return out.select(
        F.col("year").cast("int"), "is_weekend", F.col("days").cast("bigint"),
        F.col("lines").cast("bigint"), F.col("units").cast("bigint"), "revenue",
        (F.col("revenue").cast("double") / F.col("days")).alias("revenue_per_day"))


def weekend_weekday_sales(spark: SparkSession, folder: str) -> DataFrame:
    star = star_from_folder(spark, folder)
    return weekend_weekday(star.fact_order_items, build_dim_date(spark))


def sales_by_calendar_day(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every calendar day with its lines, units and revenue; 0 on days without lines."""
    per_day = (fact.where(F.col("created_at").isNotNull())
               .groupBy(F.col("created_at").alias("date_key"))
               .agg(F.count(F.lit(1)).alias("lines"),
                    F.sum("item_quantity").cast("bigint").alias("units"),
                    money_sum("total_sale_price").alias("revenue")))
    return calendar.join(per_day, "date_key", "left").select(
        *calendar.columns,
        *[F.coalesce(c, F.lit(0).cast(kind)).alias(c)
          for c, kind in [("lines", "bigint"), ("units", "bigint"), ("revenue", MONEY)]])


def calendar_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Store the calendar as the warehouse table ``dim_date`` and report each day's sales on it."""
    path = new_run_folder(spark, "calendar") + "/warehouse/dim_date"
    build_dim_date(spark).write.mode("overwrite").parquet(path)
    return sales_by_calendar_day(star_from_folder(spark, folder).fact_order_items, spark.read.parquet(path))


# -- orders and baskets -------------------------------------------------------

def pair_affinity(fact: DataFrame, dim_products: DataFrame, least_orders: int = 3) -> DataFrame:
    """Pairs of products that at least ``least_orders`` orders hold together, with their lift.

    Lift compares the orders that hold both products with what chance would give.
    A product in fewer orders cannot be in such a pair and is left out before pairs
    are formed. Orders of every size count in full.
    """
    checkpoint_root(fact.sparkSession)
    baskets = (_with_products(fact, dim_products, ["product_id"])
               .where("order_id is not null and product_id is not null")
               .select("order_id", "product_id").distinct().checkpoint())
    held = baskets.groupBy("product_id").agg(F.count("*").alias("orders")).where(F.col("orders") >= least_orders)
    total = baskets.agg(F.count_distinct("order_id").alias("total"))
    common = baskets.join(held, "product_id")
    one = common.select("order_id", F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a"))
    other = common.select("order_id", F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b"))
    pairs = (one.join(other, "order_id").where("product_a < product_b")
             .groupBy("product_a", "product_b")
             .agg(F.count("*").alias("together"), F.first("orders_a").alias("orders_a"), F.first("orders_b").alias("orders_b"))
             .where(F.col("together") >= least_orders))
    lift = F.col("together").cast("double") * total.scalar() / (F.col("orders_a") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "together", "orders_a", "orders_b", lift.alias("lift"))


def product_pair_affinity_bounded(spark: SparkSession, folder: str) -> DataFrame:
    star = star_from_folder(spark, folder)
    return pair_affinity(star.fact_order_items, star.dim_products)


def basket_sizes(fact: DataFrame) -> DataFrame:
    """How many orders hold each number of units, and their average value."""
    per_order = fact.groupBy("order_id").agg(
        F.sum("item_quantity").alias("units"),
        F.sum(as_money("total_sale_price")).cast(MONEY).alias("value"))
    return per_order.groupBy(F.col("units").cast("bigint").alias("units")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.col("value").cast("double")).alias("avg_value"))


def basket_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return basket_sizes(star_from_folder(spark, folder).fact_order_items)


def status_funnel(orders: DataFrame) -> DataFrame:
    """Orders per order month and lifecycle status, with each status's share.

    One row survives per order id: the latest creation time, then the status
    furthest along the lifecycle (unknown statuses count as Other, last).
    """
    status = canonical_status("status", other="Other")
    rank = F.when(status == "Other", F.lit(len(ORDER_STATUSES) + 1)).otherwise(status_rank(status))
    valid = (orders.where(F.col("order_id").isNotNull() & F.col("created_at").isNotNull())
             .select("order_id", "created_at", status.alias("status"), rank.alias("rank")))
    best = valid.groupBy("order_id").agg(
        F.max(F.struct("created_at", "rank", "status")).alias("best"))
    months = best.select(month_text(utc_date(F.col("best.created_at"))).alias("month"),
                         F.col("best.status").alias("status"))
    counts = months.groupBy("month", "status").agg(F.count(F.lit(1)).alias("orders"))
    total = F.sum("orders").over(Window.partitionBy("month"))
    return counts.select("month", "status", "orders",
                         (F.col("orders") / total).cast("double").alias("share"))


def order_status_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return status_funnel(read_source(spark, folder, "orders"))


# -- buyers -------------------------------------------------------------------

def buyer_lifetime(fact: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Per buyer: orders, units, revenue, profit, first and last order date."""
    lines = _with_users(fact, dim_users, ["user_id"])
    per_order = lines.groupBy("user_id", "order_id").agg(
        F.sum("item_quantity").alias("units"),
        F.sum(as_money("total_sale_price")).alias("revenue"),
        F.sum(as_money("profit")).alias("profit"),
        F.min("created_at_partition").alias("first_order"),
        F.max("created_at_partition").alias("last_order"))
    return per_order.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.sum("profit").cast(MONEY).alias("profit"),
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"))


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    star = star_from_folder(spark, folder)
    return buyer_lifetime(star.fact_order_items, star.dim_users)


def rfm_scores(lifetime: DataFrame, as_of: dt.date = LOAD_CUTOFF) -> DataFrame:
    """Recency, frequency and monetary scores 1 to 5 (5 is best).

    Each score cuts the buyers, ranked by one measure with ties broken by
    user id, into five equal bands: ``ceil(5 * position / buyers)``.
    """
    buyers = lifetime.where(F.col("last_order").isNotNull()).select(
        "user_id", F.datediff(F.lit(as_of), "last_order").alias("recency_days"),
        F.col("orders").alias("frequency"), F.col("revenue").alias("monetary"))
    scored = buyers
    for score, order in [("r_score", [F.col("recency_days").desc(), F.col("user_id")]),
                         ("f_score", [F.col("frequency"), F.col("user_id")]),
                         ("m_score", [F.col("monetary"), F.col("user_id")])]:
        scored = with_positions(scored, order, name="_p", total_name="_n")
        scored = (scored.withColumn(score, F.ceil(5 * F.col("_p") / F.col("_n")).cast("int"))
                  .drop("_p", "_n"))
    return scored.select("user_id", F.col("recency_days").cast("int"),
                         F.col("frequency").cast("bigint"), "monetary",
                         "r_score", "f_score", "m_score")


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    star = star_from_folder(spark, folder)
    return rfm_scores(buyer_lifetime(star.fact_order_items, star.dim_users))


def _buyer_months(fact: DataFrame, dim_users: DataFrame) -> DataFrame:
    """One row per buyer and order month, with the month's revenue."""
    lines = _with_users(_dated(fact), dim_users, ["user_id"])
    return lines.groupBy("user_id", month_text("created_at_partition").alias("month")).agg(
        F.sum(as_money("total_sale_price")).alias("revenue"))


def new_and_returning(fact: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Per month: first-time buyers versus buyers who ordered in an earlier month."""
    months = _buyer_months(fact, dim_users)
    first = months.withColumn("first_month", F.min("month").over(Window.partitionBy("user_id")))
    is_new = F.col("month") == F.col("first_month")
    zero = F.lit(0).cast(MONEY)
    return first.groupBy("month").agg(
        F.count_if(is_new).alias("new_buyers"),
        F.count_if(~is_new).alias("returning_buyers"),
        F.coalesce(F.sum(F.when(is_new, F.col("revenue"))).cast(MONEY), zero).alias("new_revenue"),
        F.coalesce(F.sum(F.when(~is_new, F.col("revenue"))).cast(MONEY), zero)
        .alias("returning_revenue"))


def new_vs_returning_buyers(spark: SparkSession, folder: str) -> DataFrame:
    star = star_from_folder(spark, folder)
    return new_and_returning(star.fact_order_items, star.dim_users)


def cohort_retention(fact: DataFrame, dim_users: DataFrame, clean_users: DataFrame) -> DataFrame:
    """Buyers per sign-up month and months since sign-up."""
    cohorts = clean_users.where(F.col("created_at").isNotNull()).select(
        "user_id", utc_date("created_at").alias("signed_up"))
    cohorts = cohorts.select("user_id", month_text("signed_up").alias("cohort"),
                             (F.year("signed_up") * 12 + F.month("signed_up")).alias("cohort_index"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    lines = _with_users(_dated(fact), dim_users, ["user_id"])
    active = lines.select(
        "user_id",
        (F.year("created_at_partition") * 12 + F.month("created_at_partition")).alias("month_index")
    ).distinct()
    joined = active.join(cohorts, "user_id", "inner")
    counts = joined.groupBy("cohort", (F.col("month_index") - F.col("cohort_index"))
                            .cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("buyers"))
    out = counts.join(sizes, "cohort", "inner")
    return out.select("cohort", "months_since", F.col("buyers").cast("bigint"),
                      F.col("cohort_size").cast("bigint"),
                      (F.col("buyers") / F.col("cohort_size")).cast("double").alias("retention"))


def signup_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    silver = clean(read_sources(spark, folder))
    star = model(silver)
    return cohort_retention(star.fact_order_items, star.dim_users, silver.users)


def traffic_source_sales(fact: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Buyers, orders and revenue per traffic source and order year."""
    lines = _with_users(_dated(fact), dim_users, ["user_id", "traffic_source"])
    per_order = lines.groupBy("traffic_source", F.year("created_at_partition").alias("year"),
                              "user_id", "order_id").agg(
        F.sum(as_money("total_sale_price")).alias("revenue"))
    out = per_order.groupBy("traffic_source", "year").agg(
        F.count_distinct("user_id").alias("buyers"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("revenue").cast(MONEY).alias("revenue"))
    return out.select("traffic_source", F.col("year").cast("int"),
                      F.col("buyers").cast("bigint"), F.col("orders").cast("bigint"), "revenue",
                      (F.col("revenue").cast("double") / F.col("buyers")).alias("revenue_per_buyer"))


def traffic_source_revenue(spark: SparkSession, folder: str) -> DataFrame:
    star = star_from_folder(spark, folder)
    return traffic_source_sales(star.fact_order_items, star.dim_users)


def country_sales(fact: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Buyers, orders, units and revenue per buyer country and state."""
    lines = _with_users(fact, dim_users, ["user_id", "country", "state"])
    per_order = lines.groupBy("country", "state", "user_id", "order_id").agg(
        F.sum("item_quantity").alias("units"),
        F.sum(as_money("total_sale_price")).alias("revenue"))
    out = per_order.groupBy("country", "state").agg(
        F.count_distinct("user_id").alias("buyers"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("units").alias("units"),
        F.sum("revenue").cast(MONEY).alias("revenue"))
    return out.select("country", "state", F.col("buyers").cast("bigint"),
                      F.col("orders").cast("bigint"), F.col("units").cast("bigint"), "revenue")


def revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    star = star_from_folder(spark, folder)
    return country_sales(star.fact_order_items, star.dim_users)


# -- products -----------------------------------------------------------------

def category_growth(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Yearly revenue per category with growth over the previous year."""
    lines = _with_products(_dated(fact), dim_products, ["category"])
    yearly = lines.groupBy("category", F.year("created_at_partition").cast("int").alias("year")).agg(
        F.sum(as_money("total_sale_price")).cast(MONEY).alias("revenue"))
    by_category = Window.partitionBy("category").orderBy("year")
    prev_year = F.lag("year").over(by_category)
    prev_rev = F.lag("revenue").over(by_category)
    out = yearly.select("category", "year", "revenue",
                        F.when(prev_year == F.col("year") - 1, prev_rev).alias("previous_revenue"))
    growth = F.when(F.col("previous_revenue").isNotNull() & (F.col("previous_revenue") != 0),
                    F.col("revenue").cast("double") / F.col("previous_revenue").cast("double") - 1)
    return out.select("category", "year", "revenue", "previous_revenue", growth.alias("growth"))


def category_yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    star = star_from_folder(spark, folder)
    return category_growth(star.fact_order_items, star.dim_products)


def department_months(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Revenue and units per month and department, with the share of the month."""
    lines = _with_products(_dated(fact), dim_products, ["department"])
    monthly = lines.groupBy(month_text("created_at_partition").alias("month"), "department").agg(
        F.sum("item_quantity").cast("bigint").alias("units"),
        F.sum(as_money("total_sale_price")).cast(MONEY).alias("revenue"))
    month_total = F.sum("revenue").over(Window.partitionBy("month"))
    share = F.when(month_total != 0, F.col("revenue").cast("double") / month_total.cast("double"))
    return monthly.select("month", "department", "units", "revenue", share.alias("share"))


def monthly_department_revenue(spark: SparkSession, folder: str) -> DataFrame:
    star = star_from_folder(spark, folder)
    return department_months(star.fact_order_items, star.dim_products)


def top_products(fact: DataFrame, dim_products: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` products of each month by units (ties to the smaller id)."""
    lines = _with_products(_dated(fact), dim_products, ["product_id"])
    monthly = lines.groupBy(month_text("created_at_partition").alias("month"), "product_id").agg(
        F.sum("item_quantity").cast("bigint").alias("units"),
        F.sum(as_money("total_sale_price")).cast(MONEY).alias("revenue"))
    rank = F.row_number().over(Window.partitionBy("month")
                               .orderBy(F.col("units").desc(), F.col("product_id")))
    ranked = monthly.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top)
    return ranked.select("month", "rank", "product_id", "units", "revenue")


def top_products_by_month(spark: SparkSession, folder: str) -> DataFrame:
    star = star_from_folder(spark, folder)
    return top_products(star.fact_order_items, star.dim_products)


def category_return_rates(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Share of delivered units that came back, per department and category."""
    lines = _with_products(fact, dim_products, ["department", "category"])
    status = canonical_status("status")
    delivered = status.isin("Complete", "Returned")
    returned = status == "Returned"
    out = lines.groupBy("department", "category").agg(
        F.count_if(delivered).alias("_delivered_lines"),
        F.sum(F.when(delivered, F.col("item_quantity"))).cast("bigint").alias("delivered_units"),
        F.coalesce(F.sum(F.when(returned, F.col("item_quantity"))), F.lit(0)).cast("bigint")
        .alias("returned_units"))
    out = out.where(F.col("_delivered_lines") > 0)
    return out.select("department", "category", "delivered_units", "returned_units",
                      (F.col("returned_units") / F.col("delivered_units")).cast("double")
                      .alias("return_rate"))


def return_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    star = star_from_folder(spark, folder)
    return category_return_rates(star.fact_order_items, star.dim_products)


# -- fulfilment ---------------------------------------------------------------

def lead_times(fact: DataFrame) -> DataFrame:
    """Days from order to shipment and shipment to delivery per order month."""
    lines = _dated(fact).select(
        month_text("created_at_partition").alias("month"),
        F.datediff(key_to_date("shipped_at"), key_to_date("created_at")).alias("ship_days"),
        F.datediff(key_to_date("delivered_at"), key_to_date("shipped_at")).alias("deliver_days"))
    median = "cast(percentile_disc(0.5) within group (order by {0}_days) as int) as median_{0}_days"  # the lower one
    return lines.groupBy("month").agg(
        F.count("ship_days").alias("shipped_lines"),
        F.avg("ship_days").alias("avg_ship_days"),
        F.expr(median.format("ship")),
        F.max("ship_days").alias("max_ship_days"),
        F.count("deliver_days").alias("delivered_lines"),
        F.avg("deliver_days").alias("avg_deliver_days"),
        F.expr(median.format("deliver")))


def fulfilment_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    return lead_times(star_from_folder(spark, folder).fact_order_items)


def late_delivery_shares(fact: DataFrame, dim_distributions: DataFrame,
                         late_after_days: int = 5) -> DataFrame:
    """Share of delivered lines that took more than ``late_after_days`` days."""
    lines = fact.where(F.col("shipped_at").isNotNull() & F.col("delivered_at").isNotNull())
    lines = lines.join(dim_distributions.select("distribution_center_key", "distribution_center_id"),
                       "distribution_center_key", "left")
    shipped = key_to_date("shipped_at")
    days = F.datediff(key_to_date("delivered_at"), shipped)
    out = lines.groupBy(month_text(shipped).alias("month"), "distribution_center_id").agg(
        F.count(F.lit(1)).alias("delivered_lines"),
        F.count_if(days > late_after_days).alias("late_lines"))
    return out.select("month", "distribution_center_id", "delivered_lines", "late_lines",
                      (F.col("late_lines") / F.col("delivered_lines")).cast("double")
                      .alias("late_share"))


def late_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    star = star_from_folder(spark, folder)
    return late_delivery_shares(star.fact_order_items, star.dim_distributions)


def center_year_shipments(fact: DataFrame, dim_distributions: DataFrame) -> DataFrame:
    """Shipped lines, units and revenue per distribution centre and ship year."""
    lines = fact.where(F.col("shipped_at").isNotNull())
    lines = lines.join(
        dim_distributions.select("distribution_center_key", "distribution_center_id", "name"),
        "distribution_center_key", "left")
    out = lines.groupBy("distribution_center_id", "name",
                        F.year(key_to_date("shipped_at")).cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("item_quantity").cast("bigint").alias("units"),
        F.sum(as_money("total_sale_price")).cast(MONEY).alias("revenue"))
    return out.select("distribution_center_id", "name", "year", "lines", "units", "revenue")


def center_shipments(spark: SparkSession, folder: str) -> DataFrame:
    star = star_from_folder(spark, folder)
    return center_year_shipments(star.fact_order_items, star.dim_distributions)


def _around(centers: DataFrame, size: float) -> DataFrame:
    """For every cube, the centres in it and in the 26 cubes around it."""
    cells = sphere_cell(F.col("latitude"), F.col("longitude"), size)
    shifts = F.array(*[F.array(*map(F.lit, x)) for x in itertools.product((-1, 0, 1), repeat=3)])
    placed = centers.withColumn("_cell", F.explode(F.transform(shifts, lambda by: F.zip_with(cells, by, lambda x, step: x + step))))
    return placed.groupBy("_cell").agg(F.collect_list(F.struct("distribution_center_id", "latitude", "longitude")).alias("_centers"))


def nearest_centers(users: DataFrame, centers: DataFrame) -> DataFrame:
    """Nearest distribution centre of every user with valid coordinates; of equally near ones that with the smallest id.

    Users meet the centres of their own and the neighbouring cubes of a grid around the
    sphere, which knows no date line and no poles. A centre no farther than a cube is wide
    is the nearest. Only users without one look again, in cubes twice as wide. A few
    centres share one cube, and one look settles all users.
    """
    valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    centers = centers.where(valid).select("distribution_center_id", "latitude", "longitude")
    left = users.where(valid).select("user_id", "latitude", "longitude")
    count, size, found = centers.count(), WHOLE_SPHERE, []
    if count > CENTERS_PER_LOOK:
        checkpoint_root(users.sparkSession)
        size = WHOLE_SPHERE / 2 ** int(math.log2(count / CENTERS_PER_LOOK) / 2 + 1)
    while True:
        distances = F.transform("_centers", lambda x: F.struct(
            haversine_km(F.col("latitude"), F.col("longitude"), x["latitude"], x["longitude"]).alias("distance_km"),
            x["distribution_center_id"].alias("distribution_center_id")))
        looked = (left.withColumn("_cell", sphere_cell(F.col("latitude"), F.col("longitude"), size)).join(_around(centers, size), "_cell", "left")
                  .select("user_id", "latitude", "longitude", F.array_min(distances).alias("best")))
        if size >= WHOLE_SPHERE:
            found.append(looked.where("best is not null"))
            break
        looked = looked.checkpoint()
        near = F.coalesce(F.col("best.distance_km") <= size * EARTH_RADIUS_KM, F.lit(False))
        found.append(looked.where(near))
        left = looked.where(~near).drop("best")
        if left.isEmpty():
            break
        size *= 2
    return functools.reduce(DataFrame.union, found).select("user_id", "best.distribution_center_id", "best.distance_km")


def nearest_center_per_user(spark: SparkSession, folder: str) -> DataFrame:
    users = cleaning.clean_users(read_source(spark, folder, "users"))
    centers = cleaning.clean_distribution_centers(read_source(spark, folder, "distribution_centers"))
    return nearest_centers(users, centers)
