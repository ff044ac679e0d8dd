"""Probable duplicate shoppers: ids linked by e-mail or by postal address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillroll.operators.components import components
from tillroll.session import checkpoint_root
from tillroll.sources.tables import read_changes, read_source


def identity_links(users: DataFrame) -> DataFrame:
    """Edges from user ids to the values that link them.

    E-mails are trimmed and lower-cased (empty never links); addresses link
    on the exact street and postal code, both present.
    """
    email = F.lower(F.trim(F.col("email")))
    by_email = users.where(F.col("id").isNotNull() & email.isNotNull() & (email != "")).select(
        F.col("id").alias("node"),
        F.struct(F.lit("email").alias("kind"), email.alias("a"), F.lit(None).cast("string").alias("b"))
        .alias("link"))
    by_address = users.where(F.col("id").isNotNull() & F.col("street_address").isNotNull()
                             & F.col("postal_code").isNotNull()).select(
        F.col("id").alias("node"),
        F.struct(F.lit("address").alias("kind"), F.col("street_address").alias("a"),
                 F.col("postal_code").alias("b")).alias("link"))
    return by_email.unionByName(by_address)


def identity_clusters(users: DataFrame) -> DataFrame:
    """One row per user id: the smallest id of its component and the size."""
    nodes = users.where(F.col("id").isNotNull()).select(F.col("id").alias("node"))
    labels = components(nodes, identity_links(users))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("user_id"), F.col("component").alias("cluster_id"),
        F.col("cluster_size").cast("bigint"))


def user_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    users = read_source(spark, folder, "users").unionByName(read_changes(spark, folder, "users"))
    return identity_clusters(users)
