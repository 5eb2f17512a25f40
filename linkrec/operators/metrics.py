"""Ranking metrics over rows of ``recommended`` (ranked ids) and ``actual`` (relevant ids).

Each metric is a per-row column expression over arrays, averaged in one aggregation; no
rows reach the driver. The definitions are those of Spark's ``RankingMetrics``:

* precision at k: hits among the first k, divided by k even when the list is shorter;
* average precision: the sum of precision at each hit position, over the relevant count;
* recall: distinct hits anywhere in the list, over the relevant count (mean per row);
* NDCG at k: binary gains discounted by 1 / log2(position + 1), over the ideal ordering.

Rows with an empty ``actual`` score 0. Every mean is 0 over no rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def _rec() -> Column:
    return F.col("recommended")


def _act() -> Column:
    return F.col("actual")


def _relevant() -> Column:
    return F.size(F.array_distinct(_act()))


def precision_at(k: int) -> Column:
    hits = F.size(F.filter(F.slice(_rec(), 1, k), lambda x: F.array_contains(_act(), x)))
    return hits / F.lit(float(k))


def average_precision() -> Column:
    flags = F.transform(_rec(), lambda x: F.array_contains(_act(), x))
    start = F.struct(F.lit(0).alias("h"), F.lit(0.0).alias("s"), F.lit(0).alias("i"))
    acc = F.aggregate(flags, start, lambda a, hit: F.struct(
        (a["h"] + hit.cast("int")).alias("h"),
        (a["s"] + F.when(hit, (a["h"] + 1) / (a["i"] + 1)).otherwise(F.lit(0.0))).alias("s"),
        (a["i"] + 1).alias("i"),
    ))
    n = _relevant()
    return F.when(n > 0, acc["s"] / n).otherwise(F.lit(0.0))


def recall() -> Column:
    n = _relevant()
    hits = F.size(F.array_intersect(F.array_distinct(_rec()), F.array_distinct(_act())))
    return F.when(n > 0, hits / n).otherwise(F.lit(0.0))


def ndcg_at(k: int) -> Column:
    gains = F.transform(F.slice(_rec(), 1, k), lambda x, i: F.when(
        F.array_contains(_act(), x), 1.0 / F.log2(i + 2)).otherwise(F.lit(0.0)))
    dcg = F.aggregate(gains, F.lit(0.0), lambda a, g: a + g)
    n = F.least(F.lit(k), _relevant())
    ideal = F.aggregate(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), F.lit(0.0),
                        lambda a, i: a + 1.0 / F.log2(i + 1))
    return F.when(n > 0, dcg / ideal).otherwise(F.lit(0.0))


def _mean(c: Column, name: str) -> Column:
    return F.coalesce(F.avg(c), F.lit(0.0)).alias(name)


def _per_k(rankings: DataFrame, metric, ks: Iterable[int]) -> DataFrame:
    ks = list(ks)
    row = rankings.agg(*[_mean(metric(k), f"v{k}") for k in ks])
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(k).cast("int").alias("k"), F.col(f"v{k}").alias("value")) for k in ks])))


def precision_at_k(rankings: DataFrame, ks: Iterable[int] = (50, 100)) -> DataFrame:
    """``k, value``: mean precision at each k."""
    return _per_k(rankings, precision_at, ks)


def ndcg_at_k(rankings: DataFrame, ks: Iterable[int] = (50, 100)) -> DataFrame:
    """``k, value``: mean NDCG at each k."""
    return _per_k(rankings, ndcg_at, ks)


def mean_average_precision(rankings: DataFrame) -> DataFrame:
    """``value``: mean average precision."""
    return rankings.agg(_mean(average_precision(), "value"))


def mean_recall(rankings: DataFrame) -> DataFrame:
    """``value``: mean per-row recall over the whole list."""
    return rankings.agg(_mean(recall(), "value"))


def ranking_metrics(rankings: DataFrame, ks: Iterable[int] = (50, 100)) -> DataFrame:
    """``metric, value``: precision at each k, MAP, recall and NDCG at each k, in one pass."""
    ks = list(ks)
    cols = [(f"precision_at_{k}", precision_at(k)) for k in ks]
    cols += [("mean_average_precision", average_precision()), ("recall", recall())]
    cols += [(f"ndcg_at_{k}", ndcg_at(k)) for k in ks]
    row = rankings.agg(*[_mean(c, name) for name, c in cols])
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("metric"), F.col(name).alias("value")) for name, _ in cols])))
