"""The calendar dimension: one row per day with 19 attributes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillroll.functions.dates import date_key

DEFAULT_START = dt.date(2016, 1, 1)
DEFAULT_END = dt.date(2030, 12, 31)


def _as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def build_dim_date(spark: SparkSession, start: dt.date | str = DEFAULT_START,
                   end: dt.date | str = DEFAULT_END) -> DataFrame:
    """Every day from ``start`` to ``end``, both included.

    ``week_of_year`` counts Sunday-based weeks from 0 (days before the first
    Sunday of the year are week 0); the ISO columns follow ISO 8601.
    """
    start, end = _as_date(start), _as_date(end)
    if end < start:
        raise ValueError(f"the calendar would end on {end}, before it starts on {start}")
    d = F.col("date_actual")
    base = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date_actual"))
    quarter = F.quarter(d)
    iso_week = F.weekofyear(d)
    iso_year = F.extract(F.lit("YEAROFWEEK"), d)
    return base.select(
        date_key(d).alias("date_key"),
        d,
        F.dayofmonth(d).alias("day_of_month"),
        F.month(d).alias("month_number"),
        F.year(d).alias("year"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "MMMM").alias("month_name"),
        quarter.alias("quarter"),
        F.format_string("Q%d-%d", quarter, F.year(d)).alias("year_quarter"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.dayofweek(d).alias("day_of_week"),
        F.dayofyear(d).alias("day_of_year"),
        F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int").alias("week_of_year"),
        F.trunc(d, "month").alias("first_day_of_month"),
        F.last_day(d).alias("last_day_of_month"),
        F.format_string("%04d-%02d", F.year(d), F.month(d)).alias("yyyy_mm"),
        iso_week.alias("iso_week_of_year"),
        iso_year.cast("int").alias("iso_year"),
        F.format_string("%d-W%02d", iso_year, iso_week).alias("iso_year_week"),
    )
