"""Learned models over the star schema, trained with Spark ML on executors."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tillroll.functions.dates import key_to_date
from tillroll.functions.text import canonical_status
from tillroll.plans.pipeline import star_from_folder
from tillroll.plans.reports import LOAD_CUTOFF, buyer_lifetime
from tillroll.session import checkpoint_root

SEGMENTS = 4


def customer_segments(lifetime: DataFrame, as_of: dt.date = LOAD_CUTOFF, k: int = SEGMENTS,
                      seed: int = 7) -> DataFrame:
    """K-means segments of buyers on recency, frequency and spend.

    Features are log-scaled and standardised; k-means|| initialisation and
    Lloyd iterations run as distributed jobs over the buyer table.
    """
    buyers = lifetime.where(F.col("last_order").isNotNull()).select(
        "user_id", F.datediff(F.lit(as_of), "last_order").alias("recency_days"),
        F.col("orders").alias("frequency"), F.col("revenue").cast("double").alias("monetary"))
    features = buyers.select(
        "*", F.log1p(F.greatest(F.col("recency_days"), F.lit(0))).alias("_r"),
        F.log1p("frequency").alias("_f"), F.log1p(F.coalesce("monetary", F.lit(0.0))).alias("_m"))
    checkpoint_root(features.sparkSession)
    features = features.checkpoint()  # every iteration reads them
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="segment", k=k, seed=seed, maxIter=30),
    ])
    model = pipeline.fit(features)
    return model.transform(features).select(
        "user_id", F.col("segment").cast("int"), F.col("recency_days").cast("int"),
        F.col("frequency").cast("bigint"), "monetary")


def kmeans_customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    star = star_from_folder(spark, folder)
    return customer_segments(buyer_lifetime(star.fact_order_items, star.dim_users))


RETURN_TRAIN_END = "2024-07-01"
RETURN_SCORE_START, RETURN_SCORE_END = "2024-07-01", "2024-11-30"


def delivered_lines(fact: DataFrame, dim_products: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Delivered lines (Complete or Returned) of known products and users, with
    features known at shipment.

    No feature uses the status, the return date or anything recorded after
    delivery.
    """
    status = canonical_status("status")
    lines = (fact.where(status.isin("Complete", "Returned"))
             .join(dim_products.select("product_key", "category", "department", "brand"),
                   "product_key")
             .join(dim_users.select("user_key", "age", "gender", "traffic_source", "country"),
                   "user_key"))
    ship_days = F.datediff(key_to_date("shipped_at"), key_to_date("created_at"))
    return lines.select(
        "order_id", "product_key", "created_at_partition",
        (status == "Returned").cast("double").alias("label"),
        F.coalesce("sale_price", F.lit(0.0)).alias("sale_price"),
        F.log1p(F.coalesce("sale_price", F.lit(0.0))).alias("log_price"),
        (F.coalesce("sale_price", F.lit(0.0)) > 120).cast("double").alias("premium"),
        F.coalesce("item_quantity", F.lit(1)).cast("double").alias("quantity"),
        F.coalesce(F.col("age"), F.lit(40)).cast("double").alias("age"),
        F.coalesce(ship_days, F.lit(0)).cast("double").alias("ship_days"),
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c)
          for c in ["category", "department", "gender", "traffic_source"]])


def return_scores(lines: DataFrame) -> DataFrame:
    """Fit a logistic regression on early lines and score the later window."""
    checkpoint_root(lines.sparkSession)
    lines = lines.checkpoint()  # fitting reads them many times
    train = lines.where(F.col("created_at_partition") < F.lit(RETURN_TRAIN_END).cast("date"))
    score = lines.where(F.col("created_at_partition").between(
        F.lit(RETURN_SCORE_START).cast("date"), F.lit(RETURN_SCORE_END).cast("date")))
    categorical = ["category", "department", "gender", "traffic_source"]
    stages = [StringIndexer(inputCols=categorical, outputCols=[f"{c}_ix" for c in categorical],
                            handleInvalid="keep")]
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical],
                                outputCols=[f"{c}_vec" for c in categorical], handleInvalid="keep"))
    stages.append(VectorAssembler(
        inputCols=["sale_price", "log_price", "premium", "quantity", "age", "ship_days"]
        + [f"{c}_vec" for c in categorical], outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                                     regParam=0.01))
    model = Pipeline(stages=stages).fit(train)
    return score.select("order_id", "product_key", _compiled(model, categorical).alias("return_probability"))


def _compiled(model: PipelineModel, categorical: list[str]) -> Column:
    """The fitted probability as arithmetic on columns, so that scoring carries no model object.

    Text that was not seen in training has a coefficient of its own, as in the model.
    """
    indexer, encoder, assembler, regression = model.stages
    weights = iter(regression.coefficients.toArray().tolist())
    total = F.lit(float(regression.intercept))
    for name in assembler.getInputCols()[:-len(categorical)]:
        total = total + F.col(name) * next(weights)
    for name, labels, size in zip(categorical, indexer.labelsArray, encoder.categorySizes):
        own = [next(weights) for _ in range(size)]  # one for each label, then for unseen text
        known = F.create_map(*[F.lit(x) for pair in zip(labels, own) for x in pair]) if labels else F.create_map()
        total = total + F.coalesce(F.try_element_at(known, F.col(name)), F.lit(own[len(labels)] if len(own) > len(labels) else 0.0))
    return 1 / (1 + F.exp(-total))


def return_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    star = star_from_folder(spark, folder)
    return return_scores(delivered_lines(star.fact_order_items, star.dim_products, star.dim_users))


def weekly_forecast(fact: DataFrame, dim_products: DataFrame, cutoff: dt.date = LOAD_CUTOFF,
                    half_life_weeks: float = 4.0) -> DataFrame:
    """Next week's units per category: a straight line through all weeks of its history.

    A week weighs half as much as one ``half_life_weeks`` later. Weeks start on
    Monday; the one that ``cutoff`` falls in is incomplete and is the one forecast.
    Weeks without sales count as 0, and so does a forecast below zero.
    """
    this_week = F.date_trunc("week", F.lit(cutoff)).cast("date")
    week = F.date_trunc("week", F.col("created_at_partition")).cast("date")
    sold = (fact.join(dim_products.select("product_key", "category"), "product_key")
            .groupBy("category", week.alias("week_start")).agg(F.sum("item_quantity").cast("double").alias("units"))
            .where(F.col("week_start") < this_week))
    weeks = sold.groupBy("category").agg(F.min("week_start").alias("_first")).select(
        "category", F.explode(F.sequence("_first", F.date_sub(this_week, 7), F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    history = weeks.withColumnRenamed("category", "_category").join(
        sold.withColumnRenamed("week_start", "_week"),
        F.col("_category").eqNullSafe(F.col("category")) & (F.col("week_start") == F.col("_week")), "left")
    x = F.datediff("week_start", this_week) / 7  # 0 is the week to forecast
    y = F.coalesce("units", F.lit(0.0))
    weight = F.pow(F.lit(0.5), -x / half_life_weeks)
    sums = history.groupBy(F.col("_category").alias("category")).agg(
        F.count("*").cast("int").alias("weeks_of_history"), F.sum(weight).alias("_w"), F.sum(weight * x).alias("_x"),
        F.sum(weight * y).alias("_y"), F.sum(weight * x * y).alias("_xy"), F.sum(weight * x * x).alias("_xx"))
    spread = F.col("_w") * F.col("_xx") - F.col("_x") * F.col("_x")
    trend = F.when(F.col("weeks_of_history") > 1, (F.col("_w") * F.col("_xy") - F.col("_x") * F.col("_y")) / spread).otherwise(0.0)
    level = F.col("_y") / F.col("_w")
    return sums.select(
        "category", this_week.alias("forecast_week"),
        F.greatest(F.lit(0.0), level - trend * F.col("_x") / F.col("_w")).alias("forecast_units"),
        level.alias("recent_level"), trend.alias("weekly_trend"), "weeks_of_history")


def weekly_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    star = star_from_folder(spark, folder)
    return weekly_forecast(star.fact_order_items, star.dim_products)
