"""Compare recommenders on the same held-out pages, with intervals that tell real gains from chance.

Each user's last page is held out, and a recommender is judged by the place at which it lists that page. To see
how much a mean gain owes to chance, as many users as there are get drawn anew with replacement, many times over.
A user's gain depends only on the places in two lists, so users with equal places are counted first. A redraw
then draws these counts instead of users, and costs the same for a thousand users as for a billion.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrec.operators import recommend
from linkrec.session import checkpoint_root

#: The share of redrawn means between the two bounds.
LEVEL = 0.95
REDRAWS = 4000
#: Redraws computed at a time.
_BATCH = 100


def hold_out_last(positions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(train, held)``, both ``user_id, page_id``: held is the last page of each user with two pages or more.

    ``positions`` has ``user_id, page_id, position``, one row per user and page, with positions from 1.
    """
    last = F.max("position").over(Window.partitionBy("user_id"))
    marked = positions.withColumn("held", (F.col("position") == last) & (last > 1))
    return marked.where("NOT held").select("user_id", "page_id"), marked.where("held").select("user_id", "page_id")


def popular_places(train: DataFrame, held: DataFrame, k: int = 100) -> DataFrame:
    """``user_id, place``: where the held-out page stands among the pages with most training users.

    A user's own training pages are not listed; ties go to the smaller page id. Users whose page is not among the
    first ``k`` have no row. No lists are made: a page's place is its overall rank without the user's own pages
    that rank higher.
    """
    most = train.groupBy("user_id").count().agg(F.max("count")).first()[0] or 0
    users = train.groupBy("page_id").agg(F.count(F.lit(1)).alias("users"))
    order = [F.desc("users"), F.asc("page_id")]
    # A user skips at most `most` pages, so lower ranks reach nobody's list, and this table stays small.
    top = users.orderBy(*order).limit(k + most).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    top = F.broadcast(top.select("page_id", "rank"))
    mine = held.join(top, "page_id").select("user_id", F.col("rank").alias("held_rank"))
    skipped = train.join(top, "page_id").join(mine, "user_id").where("rank < held_rank").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("skipped"))
    place = F.col("held_rank") - F.coalesce("skipped", F.lit(0))
    return mine.join(skipped, "user_id", "left").select("user_id", place.cast("int").alias("place")).where(F.col("place") <= k)


def linked_places(train: DataFrame, held: DataFrame, edges: DataFrame, k: int = 100) -> DataFrame:
    """``user_id, place``: where the held-out page stands among those that most of the training pages link to."""
    judged = train.join(held.select("user_id"), "user_id", "left_semi")
    lists = recommend.recommend_linked(judged, edges, k)
    return lists.join(held, ["user_id", "page_id"]).select("user_id", F.col("position").alias("place"))


def model_places(train: DataFrame, held: DataFrame, k: int = 100, **options) -> DataFrame:
    """``user_id, place``: where a factor model of the training pages lists the held-out page.

    ``options`` go to :func:`linkrec.operators.recommend.fit_als`.
    """
    if train.isEmpty():
        return held.select("user_id", F.lit(0).alias("place")).where("false")
    model = recommend.fit_als(train.withColumn("rating", F.lit(1.0)), **options)
    lists = recommend.recommend(model, held, k, exclude=train)
    return lists.join(held, "user_id").select(
        "user_id", F.array_position("recommended", F.col("page_id")).cast("int").alias("place")).where("place > 0")


def _measures(place: Column, k: int) -> dict[str, Column]:
    return {"hit_rate": F.when(place.isNotNull(), 1.0).otherwise(0.0),
            f"ndcg_at_{k}": F.coalesce(1 / F.log2(place + 1), F.lit(0.0))}


def redrawn_bounds(counts: pd.DataFrame, gains: Sequence[str], redraws: int = REDRAWS, seed: int = 42) -> pd.DataFrame:
    """``metric, low, high``: bounds of the mean of each column of ``gains`` when users are drawn anew.

    ``counts`` has one row per kind of user and their number ``n_users``. The same rows, in any order, give the same
    bounds.
    """
    counts = counts.sort_values([*gains, "n_users"])
    n = counts["n_users"].to_numpy()
    values, total = counts[list(gains)].to_numpy(), int(n.sum())
    draw = np.random.default_rng(seed)
    means = np.concatenate([draw.multinomial(total, n / total, min(_BATCH, redraws - at)) @ values / total
                            for at in range(0, redraws, _BATCH)])
    means.sort(axis=0)
    outside = int(redraws * (1 - LEVEL) / 2)
    return pd.DataFrame({"metric": list(gains), "low": means[outside], "high": means[-1 - outside]})


def compare_places(places: DataFrame, base: str, rivals: Sequence[str], k: int = 100, redraws: int = REDRAWS,
                   seed: int = 42) -> DataFrame:
    """One row per metric: ``metric, n_users``, the mean of each recommender, and ``<rival>_low, <rival>_high``.

    ``places`` has one row per user and a column for each recommender: the place of the held-out page in its list,
    from 1 to ``k``, or null. The bounds enclose the middle 95 percent of the rival's mean gain over ``base`` when users
    are drawn anew. Without users the means are 0 and the bounds null.
    """
    names = list(_measures(F.col(base), k))
    row = places.agg(F.count(F.lit(1)).alias("n_users"), *[
        F.coalesce(F.avg(_measures(F.col(c), k)[m]), F.lit(0.0)).alias(f"{m}_{c}") for m in names for c in (base, *rivals)])
    means = row.select(F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), "n_users", *[
        F.col(f"{m}_{c}").alias(c) for c in (base, *rivals)]) for m in names])))
    # At most (k + 1)^2 kinds of users for each rival, however many users there are.
    kinds = places.select(F.col(base).alias("base"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("rival"), F.col(c).alias("place")) for c in rivals])).alias("to")).groupBy(
        "base", "to.rival", "to.place").agg(F.count(F.lit(1)).alias("n_users"))
    new, old = _measures(F.col("place"), k), _measures(F.col("base"), k)
    gains = kinds.select("rival", "n_users", *[(new[m] - old[m]).alias(m) for m in names])

    def bounds(counts: pd.DataFrame) -> pd.DataFrame:
        return redrawn_bounds(counts, names, redraws, seed).assign(rival=counts["rival"].iloc[0])

    found = gains.groupBy("rival").applyInPandas(bounds, "metric string, low double, high double, rival string")
    wide = found.groupBy("metric").pivot("rival", list(rivals)).agg(F.first("low").alias("low"), F.first("high").alias("high"))
    return means.join(wide, "metric", "left")


def compare_recommenders(positions: DataFrame, edges: DataFrame, k: int = 100, seed: int = 42, **options) -> DataFrame:
    """Compare link-based and factor-model lists of ``k`` pages with the most popular pages (:func:`compare_places`).

    ``positions`` are edit histories in long form, ``edges`` the links ``src, dst`` between their pages.
    """
    checkpoint_root(positions.sparkSession)
    train, held = hold_out_last(positions.select("user_id", "page_id", "position").checkpoint())
    places = held.select("user_id")
    for name, found in (("popularity", popular_places(train, held, k)), ("links", linked_places(train, held, edges, k)),
                        ("model", model_places(train, held, k, seed=seed, **options))):
        places = places.join(found.withColumnRenamed("place", name), "user_id", "left")
    return compare_places(places.checkpoint(), "popularity", ["links", "model"], k, seed=seed)
