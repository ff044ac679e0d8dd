"""Products to offer each buyer next, learned from what was bought before.

A product's score for a buyer is its number of buyers so far, raised by the products that
the buyer owns and that are bought together with it more often than chance would have it.
Every buyer is offered the most popular products that are new to them, and those can be
overtaken by close partners of their own products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tillroll.operators.ranking import with_positions
from tillroll.plans.pipeline import star_from_folder
from tillroll.plans.reports import pair_affinity

HISTORY_END = "2024-07-01"
OFFERS = 10
#: Partners of each product that can raise another one, the strongest first.
PARTNERS = 20
#: Orders that two products need together before their lift counts by half.
SHRINKAGE = 10


def partners(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """``(owned_id, product_id, boost)``: the strongest partners of each product."""
    pairs = pair_affinity(fact, dim_products)
    boost = (F.col("lift") - 1) * F.col("together") / (F.col("together") + SHRINKAGE)
    both = F.explode(F.array(F.struct(F.col("product_a").alias("owned_id"), F.col("product_b").alias("product_id")),
                             F.struct(F.col("product_b").alias("owned_id"), F.col("product_a").alias("product_id"))))
    strongest = Window.partitionBy("owned_id").orderBy(F.desc("boost"), "product_id")
    return (pairs.select(both.alias("pair"), boost.alias("boost")).where("boost > 0").select("pair.*", "boost")
            .withColumn("place", F.row_number().over(strongest)).where(F.col("place") <= PARTNERS).drop("place"))


def recommend(fact: DataFrame, dim_products: DataFrame, dim_users: DataFrame, history_end: str = HISTORY_END,
              offers: int = OFFERS) -> DataFrame:
    """``(user_id, rank, product_id)``: up to ``offers`` products for every buyer before ``history_end``.

    Only lines dated before it are used. No buyer is offered what they have bought. There are
    fewer offers only where fewer new products exist. Equal scores go by product_id.
    """
    history = fact.where(F.col("created_at_partition") < F.lit(history_end).cast("date"))
    bought = (history.join(dim_products.select("product_key", "product_id"), "product_key")
              .join(dim_users.select("user_key", "user_id"), "user_key").where("user_id is not null and product_id is not null")
              .select("user_id", "product_id").distinct())
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    popular = with_positions(buyers, [F.desc("buyers"), F.col("product_id")], "place")
    # with as many more products as a buyer owns, enough new ones are always among them
    own = bought.groupBy("user_id").agg(F.count("*").alias("owned"))
    columns = ["user_id", "product_id", "buyers", "boost", "is_owned"]
    best_sellers = (own.select("user_id", F.explode(F.sequence(F.lit(1), F.col("owned") + offers)).alias("place"))
                    .join(popular, "place").withColumns({"boost": F.lit(0.0), "is_owned": F.lit(False)}))
    linked = (bought.withColumnRenamed("product_id", "owned_id")
              .join(partners(history, dim_products).join(buyers, "product_id"), "owned_id").withColumn("is_owned", F.lit(False)))
    known = bought.withColumns({"buyers": F.lit(0).cast("bigint"), "boost": F.lit(0.0), "is_owned": F.lit(True)})
    candidates = best_sellers.select(*columns).union(linked.select(*columns)).union(known.select(*columns))
    ranked = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    # dealt by buyer before they are summed up: until then a task finds few that it could combine, and would hold them all
    return (candidates.repartition("user_id").groupBy("user_id", "product_id")
            .agg(F.sum("boost").alias("boost"), F.max("buyers").alias("buyers"), F.max("is_owned").alias("is_owned"))
            .where("not is_owned").withColumn("score", F.col("buyers") * (1 + F.col("boost")))
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= offers)
            .select("user_id", "rank", "product_id"))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    star = star_from_folder(spark, folder)
    return recommend(star.fact_order_items, star.dim_products, star.dim_users)
