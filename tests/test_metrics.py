import pytest

from linkrec.operators import metrics

RANKINGS = [([1, 2, 3, 4, 5], [1, 3, 9]), ([6, 7], [7]), ([1, 2, 3], [8])]


@pytest.fixture(scope="module")
def rankings(spark):
    return spark.createDataFrame(RANKINGS, "recommended array<bigint>, actual array<bigint>")


def test_precision_and_ndcg(rankings):
    p = {r.k: r.value for r in metrics.precision_at_k(rankings, (2, 5)).collect()}
    n = {r.k: r.value for r in metrics.ndcg_at_k(rankings, (2, 5)).collect()}
    assert p[2] == pytest.approx(0.333333, abs=1e-6) and p[5] == pytest.approx(0.2, abs=1e-6)
    assert n[2] == pytest.approx(0.414692, abs=1e-6) and n[5] == pytest.approx(0.444949, abs=1e-6)


def test_map_and_recall(rankings):
    assert metrics.mean_average_precision(rankings).first().value == pytest.approx(0.351852, abs=1e-6)
    assert metrics.mean_recall(rankings).first().value == pytest.approx(0.555556, abs=1e-6)


def test_empty_inputs_score_zero(spark):
    empty = spark.createDataFrame([], "recommended array<bigint>, actual array<bigint>")
    assert metrics.mean_recall(empty).first().value == 0.0
    none = spark.createDataFrame([([1], [])], "recommended array<bigint>, actual array<bigint>")
    assert {r.metric: r.value for r in metrics.ranking_metrics(none, (1,)).collect()} == {
        "precision_at_1": 0.0, "mean_average_precision": 0.0, "recall": 0.0, "ndcg_at_1": 0.0}


def test_agrees_with_spark_ranking_metrics(spark, rankings):
    from pyspark.mllib.evaluation import RankingMetrics

    ref = RankingMetrics(spark.sparkContext.parallelize([(r, a) for r, a in RANKINGS]))
    got = {r.metric: r.value for r in metrics.ranking_metrics(rankings, (2, 5)).collect()}
    assert got["mean_average_precision"] == pytest.approx(ref.meanAveragePrecision)
    assert got["ndcg_at_5"] == pytest.approx(ref.ndcgAt(5))
    assert got["precision_at_2"] == pytest.approx(ref.precisionAt(2))
