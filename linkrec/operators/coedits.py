"""Pages that the same users edit, with the cosine similarity of their sets of editors.

Pairs of a user's pages grow with the square of their number, so very active users would make nearly all pairs.
Order users by activity and call the last editor of a page in this order its busiest. If two pages share two
editors or more, all shared ones but the last come before the busiest editor of both. So no pair needs to be made
from a page and its busiest editor; whether that editor is shared, too, is looked up once for each pair found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrec.operators.skew import frequent_values, split_hot_join
from linkrec.session import checkpoint_root


def _with_busiest_editor(pairs: DataFrame) -> DataFrame:
    """``user_id, page_id, n, busiest``: the page's number of editors and its busiest one, as (pages, user_id)."""
    mine = F.struct(F.count(F.lit(1)).over(Window.partitionBy("user_id")).alias("pages"), "user_id")
    active = pairs.withColumn("editor", mine)
    pages = active.groupBy("page_id").agg(F.count(F.lit(1)).alias("n"), F.max("editor").alias("busiest"))
    return split_hot_join(pairs, pages, "page_id", "inner", frequent_values(pairs, "page_id")).select(
        "user_id", "page_id", "n", "busiest")


def shared_editors(edits: DataFrame) -> DataFrame:
    """``a, b, n_a, n_b, n_editors``: every two pages with two or more editors in common, once, with ``a < b``.

    ``edits`` has ``user_id, page_id``; repeated rows count once and rows with a null are left out. ``n_a`` and
    ``n_b`` are the pages' numbers of editors. A user's pages are paired in one task, so leave out users with
    very many pages first, as edit histories do.
    """
    checkpoint_root(edits.sparkSession)
    pairs = edits.select("user_id", "page_id").dropna().distinct().checkpoint()
    placed = _with_busiest_editor(pairs).checkpoint()
    others = placed.where(F.col("user_id") != F.col("busiest.user_id"))
    one = others.toDF("user_id", "a", "n_a", "busiest_a")
    two = others.toDF("user_id", "b", "n_b", "busiest_b")
    met = one.join(two, "user_id").where("a < b").groupBy("a", "b", "n_a", "n_b", "busiest_a", "busiest_b").agg(
        F.count(F.lit(1)).alias("n_others"))
    # Only the less busy of the two can have edited both pages.
    a_first = F.col("busiest_a") < F.col("busiest_b")
    asked = met.withColumn("user_id", F.when(a_first, F.col("busiest_a.user_id")).otherwise(F.col("busiest_b.user_id")))
    asked = asked.withColumn("page_id", F.when(a_first, F.col("b")).otherwise(F.col("a")))
    known = asked.join(pairs.withColumn("one_more", F.lit(1)), ["user_id", "page_id"], "left")
    return known.withColumn("n_editors", F.col("n_others") + F.coalesce("one_more", F.lit(0))).where(
        "n_editors >= 2").select("a", "b", "n_a", "n_b", "n_editors")


def also_edited(edits: DataFrame, k: int = 100) -> DataFrame:
    """``page_id, position, similar_id, n_editors, similarity``: the ``k`` pages most similar to each page.

    The similarity of two pages is the number of users who edited both over the square root of the product of
    their numbers of editors. Only pages with two or more common editors are listed; ties go to the smaller id.
    """
    ways = F.explode(F.array(
        F.struct(F.col("a").alias("page_id"), F.col("b").alias("similar_id"), F.col("n_b").alias("n")),
        F.struct(F.col("b").alias("page_id"), F.col("a").alias("similar_id"), F.col("n_a").alias("n"))))
    similarity = F.col("n_editors") / F.sqrt(F.col("n_a") * F.col("n_b"))
    both = shared_editors(edits).select("n_editors", similarity.alias("similarity"), ways.alias("way")).select(
        "way.*", "n_editors", "similarity")
    # n_editors ^ 2 / n orders a page's partners as the similarity does. Its whole part and the rest are compared
    # apart, since equal values must tie and the rounded similarity may differ between them.
    whole = F.expr("n_editors * n_editors div n")
    rest = F.expr("n_editors * n_editors % n / n")
    best = Window.partitionBy("page_id").orderBy(whole.desc(), rest.desc(), "similar_id")
    return both.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k).select(
        "page_id", "position", "similar_id", "n_editors", "similarity")
