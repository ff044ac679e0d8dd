"""Where each product should be stored: the distribution centre closest to its buyers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tillroll.functions.geo import haversine_km, sphere_cell
from tillroll.plans.pipeline import clean, model
from tillroll.session import checkpoint_root
from tillroll.sources.tables import read_sources

# Places that every order line is compared with at first, about.
PLACES_PER_LOOK = 64
# Width of grid cubes of which about as many touch the unit sphere.
WIDEST_CELL = 0.5
# Each level of the grid is so many times narrower than the one before.
NARROWING = 4
VALID_PLACE = "latitude between -90 and 90 and longitude between -180 and 180"
OPTION = ["center_id", "latitude", "longitude", "reach_km", "cell"]


def _places(centers: DataFrame) -> DataFrame:
    """Each place of a centre once, with all ids there and the smallest of them as ``center_id``.

    180 degrees west is 180 degrees east, and a pole has one longitude.
    """
    longitude = F.when(F.abs("latitude") == 90, 0.0).when(F.col("longitude") == -180, 180.0).otherwise(F.col("longitude"))
    return (centers.where(VALID_PLACE).groupBy("latitude", longitude.alias("longitude"))
            .agg(F.min("distribution_center_id").alias("center_id"), F.collect_set("distribution_center_id").alias("ids")))


def _cells(places: DataFrame, size: float) -> DataFrame:
    """One place of every grid cube, with the distance to the farthest other place in it."""
    placed = places.withColumn("cell", sphere_cell(F.col("latitude"), F.col("longitude"), size))
    chosen = placed.groupBy("cell").agg(F.min(F.struct("center_id", "latitude", "longitude")).alias("chosen"))
    away = haversine_km(F.col("latitude"), F.col("longitude"), F.col("chosen.latitude"), F.col("chosen.longitude"))
    return placed.join(chosen, "cell").groupBy("cell", "chosen").agg(F.max(away).alias("reach_km")).select("chosen.*", "reach_km", "cell")


def _mean_distances(lines: DataFrame) -> DataFrame:
    """Mean distance of each product's units to every place in the lines' ``options``."""
    km = haversine_km(F.col("latitude"), F.col("longitude"), F.col("option.latitude"), F.col("option.longitude"))
    return (lines.select("product_id", "latitude", "longitude", "units", F.explode("options").alias("option"))
            .groupBy("product_id", "option").agg(F.sum("units").alias("units"), (F.sum(F.col("units") * km) / F.sum("units")).alias("km"))
            .select("product_id", "units", "km", "option.*"))


def closest_centers(lines: DataFrame, centers: DataFrame, products: DataFrame) -> DataFrame:
    """The centre with the least mean distance to each product's buyers, and what moving there saves.

    ``lines`` has the product, the buyer's coordinates and the units of every order line.
    Lines meet a few dozen places at once. More centres than that are searched from
    coarse to fine: a grid cube stands for the centres in it through one of them. No other
    centre of the cube can be closer to the buyers by more than its distance to that one,
    so cubes that cannot hold the best centre are left out before the next, finer look.
    Of equally close centres that with the smallest id is best. Invalid places take no part.
    """
    lines, places = lines.where(VALID_PLACE), _places(centers)
    homes = (products.select("product_id", F.col("distribution_center_id").alias("current_center_id"))
             .join(places.select(F.explode("ids").alias("current_center_id"), F.col("center_id").alias("home")), "current_center_id", "left"))
    count, sizes = places.count(), []
    if count > PLACES_PER_LOOK:
        checkpoint_root(lines.sparkSession)
        lines = lines.checkpoint()
        sizes = [WIDEST_CELL / NARROWING ** n for n in range(math.ceil(math.log(count / PLACES_PER_LOOK, NARROWING ** 2)))]
    every = places.select("center_id", "latitude", "longitude", F.lit(0.0).alias("reach_km"), F.array(F.lit(0).cast("long")).alias("cell"))
    looks = [*(_cells(places, size) for size in sizes), every]
    # a small table whatever the number of centres, so each task can hold it
    first = looks[0].agg(F.collect_list(F.struct(*OPTION))).scalar()
    found = _mean_distances(lines.withColumn("options", first))
    for size, finer in zip(sizes, looks[1:]):
        least = F.min("km").over(Window.partitionBy("product_id"))
        open_cells = found.withColumn("least", least).where("km - reach_km <= least + 1e-6").select("product_id", F.col("cell").alias("inside"))
        finer = finer.withColumn("inside", sphere_cell(F.col("latitude"), F.col("longitude"), size))
        options = open_cells.join(finer, "inside").select("product_id", F.struct(*OPTION).alias("option"))
        if size == sizes[-1]:  # where a product lies now is always compared
            options = options.union(homes.join(every, F.col("home") == F.col("center_id")).select("product_id", F.struct(*OPTION)))
        found = _mean_distances(lines.join(options.groupBy("product_id").agg(F.collect_set("option").alias("options")), "product_id"))
    best = (found.join(homes, "product_id", "left").groupBy("product_id", "current_center_id")
            .agg(F.max("units").alias("units"), F.max(F.when(F.col("center_id") == F.col("home"), F.col("km"))).alias("current_km"),
                 F.min(F.struct("km", "center_id")).alias("best")))
    return best.select("product_id", F.col("units").cast("bigint"), "current_center_id", "current_km",
                       F.col("best.center_id").alias("best_center_id"), F.col("best.km").alias("best_km"),
                       (F.col("units") * (F.col("current_km") - F.col("best.km"))).alias("saved_km"))


def product_center_placement(spark: SparkSession, folder: str) -> DataFrame:
    """The closest centre to the buyers of every product sold, next to the one where it lies now."""
    silver = clean(read_sources(spark, folder))
    star = model(silver)
    lines = (star.fact_order_items.join(star.dim_products.select("product_key", "product_id"), "product_key")
             .join(star.dim_users.select("user_key", "latitude", "longitude"), "user_key")
             .select("product_id", "latitude", "longitude", F.col("item_quantity").alias("units")))
    return closest_centers(lines, star.dim_distributions, silver.products)
