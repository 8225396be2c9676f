"""Product recommendations using item-based collaborative filtering on product views."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    sqrt,
    stack,
    zeroifnull,
)

from cartlens.functions.conditions import present
from cartlens.functions.times import time_literal
from cartlens.operators.cooccurrence import cooccurrences, with_item_totals
from cartlens.operators.joins import lookup_join
from cartlens.operators.ordered import (
    top_n_per_group,
    sum_preceding,
    with_running_aggregates,
)
from cartlens.schemas import ATTEMPT_KEY
from cartlens.sources.workspace import materialize


def _similar_products(views_df: DataFrame) -> DataFrame:
    """Compute the cosine similarity between each ``anchor`` and every co-viewed product."""
    pairs_df = with_item_totals(
        cooccurrences(views_df.drop("views"), "user_id", "product_name")
    )
    cosine = col("owners") / sqrt(col("owners_a").cast("double") * col("owners_b"))
    symmetric = stack(
        lit(2), "item_a", "item_b", "owners_b", "item_b", "item_a", "owners_a"
    )
    return pairs_df.select(symmetric, cosine).toDF(
        "anchor", "product_name", "viewers", "cosine"
    )


def _popular_products(views_df: DataFrame) -> DataFrame:
    """Return each product's ``viewers`` count and 1-based popularity ``rank``."""
    products_df = views_df.groupBy("product_name").agg(count("*").alias("viewers"))
    products_df = products_df.withColumn("obscurity", -col("viewers"))
    order_by = ["obscurity", "product_name"]
    ranked_df = with_running_aggregates(
        products_df, [], order_by, col("obscurity"), ahead=sum_preceding(lit(1))
    )
    return ranked_df.select("product_name", "viewers", (col("ahead") + 1).alias("rank"))


def product_suggestions(
    activity_df: DataFrame, cutoff: datetime, top_k: int = 3
) -> DataFrame:
    """Recommend ``top_k`` unviewed products per user, with their rank (``place``) and ``score``.

    A product's score is the sum of its similarities to the user's viewed products, weighted by
    view count, with ties broken by popularity. Unrelated products score 0. For a user with n viewed
    products, the best of those are among the n + ``top_k`` most popular, so the result matches
    scoring the whole catalogue without needing a cross join.
    """
    train_df = activity_df.filter(col("login_time") < time_literal(cutoff))
    views_df = (
        train_df.filter(present(*ATTEMPT_KEY))
        .groupBy("user_id", "product_name")
        .agg(count("*").alias("views"))
    )
    views_df = materialize(views_df, "views")
    similar_df = materialize(_similar_products(views_df), "similar-products")
    popular_df = materialize(_popular_products(views_df), "popular-products")

    anchors_df = views_df.withColumnRenamed("product_name", "anchor")
    # Sum as decimals so that scores and ranks do not depend on row order.
    related_df = lookup_join(anchors_df, similar_df, ["anchor"], "inner").withColumn(
        "score", (col("views") * col("cosine")).cast("decimal(30,12)")
    )
    ranks = sequence(lit(1).cast("long"), col("count") + top_k)
    ranks_df = (
        views_df.groupBy("user_id")
        .count()
        .select("user_id", explode(ranks).alias("rank"))
    )
    scored_df = (
        related_df.unionByName(
            lookup_join(ranks_df, popular_df, ["rank"], "inner"),
            allowMissingColumns=True,
        )
        .groupBy("user_id", "product_name", "viewers")
        .agg(zeroifnull(F.sum("score")).cast("double").alias("score"))
    )
    unseen_df = scored_df.join(views_df, ["user_id", "product_name"], "left_anti")
    order_by = [desc("score"), desc("viewers"), asc("product_name")]
    top_k_df = top_n_per_group(unseen_df, ["user_id"], order_by, top_k)
    return top_k_df.select("user_id", "place", "product_name", "score")
