from collections import Counter

import pytest
from pyspark.sql import functions as F

from linkrec.operators.skew import frequent_values, split_hot_join


@pytest.fixture(scope="module")
def skewed(spark):
    # One key holds a third of the left rows; some keys have no right row; some are null.
    left = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).when(F.col("id") % 11 == 0, F.lit(None))
        .otherwise(F.col("id") % 500).alias("k"), F.col("id").alias("x"))
    right = spark.range(0, 400).select(F.col("id").alias("k"), (F.col("id") * 10).alias("y"))
    return left, right


def test_frequent_values_include_every_hot_key(skewed):
    left, _ = skewed
    hot = frequent_values(left, "k", 0.01)
    assert 7 in hot and len(hot) <= 100
    with pytest.raises(ValueError):
        frequent_values(left, "k", 0)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_split_join_equals_plain_join(skewed, how):
    left, right = skewed
    plain = Counter(tuple(r) for r in left.join(right, "k", how).collect())
    split = Counter(tuple(r) for r in split_hot_join(left, right, "k", how, [7, 3, 499]).collect())
    assert split == plain
    assert Counter(tuple(r) for r in split_hot_join(left, right, "k", how, []).collect()) == plain


def test_each_side_is_read_once(skewed):
    left, right = skewed
    plan = split_hot_join(left, right, "k", "inner", [7])._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" not in plan and plan.count("Range") == 2 and "broadcast" not in plan.lower()
