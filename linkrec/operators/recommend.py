"""Implicit-feedback recommender over editor histories, and a popularity baseline.

Interactions are distinct (user, page) pairs with rating 1. A seeded hash of each pair
holds out about a tenth of them; Spark ML's ALS (implicit preferences) trains on the rest
and ranks all training pages for each held-out user.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrec.functions.random import uniform
from linkrec.operators.inner_products import top_inner_products
from linkrec.operators.skew import frequent_values, split_hot_join
from linkrec.session import checkpoint_root

INT_MAX = 2**31 - 1


def interactions(histories: DataFrame) -> DataFrame:
    """``user_id, page_id, rating``: one row per user and page, however many histories name them."""
    return histories.select("user_id", F.explode("page_ids").alias("page_id")).distinct().withColumn(
        "rating", F.lit(1.0))


def split_interactions(df: DataFrame, test_fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Adds ``is_test``: a pseudo-random draw on the row's own ``(user_id, page_id)`` and the seed.

    The draw does not depend on other rows, on partitioning or on retries.
    """
    return df.withColumn("is_test", uniform(seed, F.col("user_id"), F.col("page_id")) < test_fraction)


def train_test(df: DataFrame, test_fraction: float = 0.1, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """``(train, test)``: the two sides of :func:`split_interactions`, without the flag."""
    split = split_interactions(df, test_fraction, seed)
    return split.where(~F.col("is_test")).drop("is_test"), split.where(F.col("is_test")).drop("is_test")


def check_int_ids(df: DataFrame, cols=("user_id", "page_id")) -> None:
    """Fail unless every id fits in a 32-bit signed integer, which ALS requires (one pass)."""
    aggs = [f(F.col(c)).alias(f"{name}_{c}") for c in cols for name, f in (("min", F.min), ("max", F.max))]
    row = df.agg(*aggs).first()
    for c in cols:
        lo, hi = row[f"min_{c}"], row[f"max_{c}"]
        if (hi is not None and hi > INT_MAX) or (lo is not None and lo < -INT_MAX - 1):
            raise ValueError(f"{c} values must fit in 32 bits for ALS; found the range {lo}..{hi}")


def fit_als(train: DataFrame, rank: int = 10, max_iter: int = 10, reg_param: float = 0.1, alpha: float = 1.0,
            seed: int = 42, num_blocks: int | None = None) -> ALSModel:
    """Implicit-preference ALS on ``user_id, page_id, rating``.

    ``num_blocks`` sets user and item blocks (default: the smaller of the session's shuffle
    partitions and the cluster's default parallelism, so the factor shuffles grow with the
    cluster without fragmenting small inputs). Iterations checkpoint to the session's
    checkpoint folder every 5 rounds to bound lineage.
    """
    check_int_ids(train)
    spark = train.sparkSession
    checkpoint_root(spark)
    blocks = num_blocks or max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")),
                                      spark.sparkContext.defaultParallelism))
    als = ALS(
        userCol="user_id", itemCol="page_id", ratingCol="rating", implicitPrefs=True, rank=rank,
        maxIter=max_iter, regParam=reg_param, alpha=alpha, seed=seed, coldStartStrategy="drop",
        numUserBlocks=blocks, numItemBlocks=blocks, checkpointInterval=5,
    )
    return als.fit(train.select("user_id", "page_id", "rating"))


def score_interactions(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """``user_id, page_id, prediction`` for pairs whose user and page the model knows."""
    scored = model.setColdStartStrategy("drop").transform(pairs.select("user_id", "page_id"))
    return scored.select(F.col("user_id").cast("bigint"), F.col("page_id").cast("bigint"), "prediction")


def recommend(model: ALSModel, users: DataFrame, k: int = 100, exclude: DataFrame | None = None) -> DataFrame:
    """``user_id, recommended``: the ``k`` best-scored pages per known user, best first.

    With ``exclude`` (``user_id, page_id`` pairs, usually the training rows) a user's own pages are
    left out. Most users meet only the pages with the longest factors (:mod:`linkrec.operators.inner_products`).
    """
    known = model.userFactors.select(F.col("id").cast("bigint").alias("id"), "features").join(
        users.select(F.col("user_id").cast("bigint").alias("id")).distinct(), "id", "left_semi")
    if exclude is not None:
        seen = exclude.groupBy(F.col("user_id").cast("bigint").alias("id")).agg(F.collect_set(F.col("page_id").cast("bigint")).alias("exclude"))
        known = known.join(seen, "id", "left")
    return top_inner_products(known, model.itemFactors, k).toDF("user_id", "recommended")


def ranking_inputs(recs: DataFrame, test: DataFrame) -> DataFrame:
    """``user_id, recommended, actual``: each recommended user's held-out pages, each once."""
    actual = test.groupBy("user_id").agg(F.collect_set("page_id").alias("actual"))
    return recs.join(actual, "user_id").select("user_id", "recommended", "actual")


def popularity_ranking_inputs(histories: DataFrame, k: int = 100) -> DataFrame:
    """A deterministic baseline: the last page of each history of two or more pages is held out,
    and every user is recommended the ``k`` pages with most distinct training users
    (ties by smaller id). ``user_id, recommended, actual``.

    The top list is at most ``k`` ids and is computed once, as a scalar subquery.
    """
    items = histories.select("user_id", F.posexplode("page_ids").alias("pos", "page_id"),
                             F.size("page_ids").alias("n"))
    train = items.where((F.col("n") < 2) | (F.col("pos") < F.col("n") - 1))
    # Distinct (page, user) pairs shuffle on both keys, then per-page counts combine
    # map-side, so a page edited by a large share of users does not load one task.
    popularity = train.select("page_id", "user_id").distinct().groupBy("page_id").agg(
        F.count(F.lit(1)).alias("users"))
    top = popularity.orderBy(F.desc("users"), F.asc("page_id")).limit(k)
    top_list = top.agg(F.sort_array(F.collect_list(F.struct(-F.col("users"), F.col("page_id"))))["page_id"])
    held = histories.where(F.size("page_ids") >= 2)
    return held.select(
        "user_id",
        F.coalesce(top_list.scalar(), F.array().cast("array<bigint>")).alias("recommended"),
        F.array(F.element_at("page_ids", -1)).alias("actual"),
    )


def recommend_linked(pairs: DataFrame, edges: DataFrame, k: int = 100) -> DataFrame:
    """``user_id, position, page_id, n_links``: the ``k`` unedited pages that most of a user's pages link to.

    ``pairs`` has one row per ``user_id, page_id``. Repeated links from a page count once; ties go to the
    smaller page id. A page that very many users edited is joined with its links in several portions.
    """
    links = edges.distinct().select(F.col("src").alias("page_id"), "dst")
    met = split_hot_join(pairs, links, "page_id", "inner", frequent_values(pairs, "page_id"))
    votes = met.select("user_id", F.col("dst").alias("page_id"), F.lit(1).alias("link"), F.lit(0).alias("own"))
    own = pairs.select("user_id", "page_id", F.lit(0).alias("link"), F.lit(1).alias("own"))
    counted = votes.unionByName(own).groupBy("user_id", "page_id").agg(
        F.sum("link").alias("n_links"), F.max("own").alias("own")).where("own = 0")
    best = Window.partitionBy("user_id").orderBy(F.desc("n_links"), "page_id")
    return counted.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k).select(
        "user_id", "position", "page_id", "n_links")
