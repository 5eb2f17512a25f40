"""Topics for articles without any, suggested by the articles they are linked with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrec.operators.skew import frequent_values, split_hot_join
from linkrec.session import checkpoint_root


def suggest_topics(articles: DataFrame, edges: DataFrame, topics: DataFrame) -> DataFrame:
    """``page_id, category, n_with, n_labelled``: the topic that most of an unlabelled article's neighbours have.

    ``articles`` has ``page_id``, ``edges`` are links ``src, dst``, ``topics`` has ``page_id, category``; rows may
    repeat. Neighbours are the other pages linked with an article in either direction. ``n_with`` of them have
    the topic and ``n_labelled`` have any; ties go to the first topic in code-point order. Articles with a topic,
    and those without a labelled neighbour, have no row.
    """
    checkpoint_root(edges.sparkSession)
    labels = topics.dropna().groupBy(F.col("page_id").alias("neighbour")).agg(F.collect_set("category").alias("topics")).checkpoint()
    wanted = articles.select("page_id").distinct().join(
        labels.select(F.col("neighbour").alias("page_id")), "page_id", "left_anti")
    ends = F.explode(F.array(F.struct(F.col("src").alias("page_id"), F.col("dst").alias("neighbour")),
                             F.struct(F.col("dst").alias("page_id"), F.col("src").alias("neighbour"))))
    linked = edges.where("src <> dst").select(ends.alias("e")).select("e.*").distinct().checkpoint()
    # Much-linked pages are joined in portions, on either end.
    asked = split_hot_join(linked, wanted, "page_id", "left_semi", frequent_values(linked, "page_id"))
    met = split_hot_join(asked, labels, "neighbour", "inner", frequent_values(linked, "neighbour"))
    # One more entry for each neighbour, without a category, counts the labelled ones.
    votes = met.select("page_id", F.explode(F.array_append("topics", F.lit(None).cast("string"))).alias("category"))
    counts = votes.groupBy("page_id", "category").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.when(F.col("category").isNotNull(), F.struct((-F.col("n")).alias("less"), "category")))
    return counts.groupBy("page_id").agg(best.alias("best"), F.max("n").alias("n_labelled")).select(
        "page_id", "best.category", (-F.col("best.less")).alias("n_with"), "n_labelled")
