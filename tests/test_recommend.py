import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linkrec.operators import inner_products, recommend
from linkrec.operators.inner_products import top_inner_products
from linkrec.plans import jobs
from linkrec.sinks.text import write_histories


@pytest.fixture(scope="module")
def trained(spark):
    # Invented interactions: two communities of users, each editing its own block of pages.
    rows = [(u, p, 1.0) for u in range(1, 41) for p in range(1, 61) if (u <= 20) == (p <= 30) and (u * p) % 3 != 0]
    df = spark.createDataFrame(rows, "user_id bigint, page_id bigint, rating double")
    split = recommend.split_interactions(df, 0.2, 42)
    train, test = split.where(~F.col("is_test")), split.where(F.col("is_test"))
    return split, train, test, recommend.fit_als(train, rank=4, max_iter=5)


def test_split_is_repeatable_and_near_the_fraction(trained, spark):
    split, *_ = trained
    again = recommend.split_interactions(split.drop("is_test").repartition(5), 0.2, 42)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in split.collect())
    n, k = split.count(), split.where("is_test").count()
    assert abs(k - 0.2 * n) <= 4 * (0.16 * n) ** 0.5 + 2


def test_recommendations_are_ranked_and_exclusion_works(trained, spark):
    _, train, test, model = trained
    recs = recommend.recommend(model, test, 10)
    rows = recs.collect()
    assert rows and all(len(r.recommended) == 10 == len(set(r.recommended)) for r in rows)
    r0 = rows[0]
    scores = recommend.score_interactions(model, spark.createDataFrame(
        [(r0.user_id, p) for p in r0.recommended], "user_id bigint, page_id bigint"))
    by_page = {r.page_id: r.prediction for r in scores.collect()}
    ordered = [by_page[p] for p in r0.recommended]
    assert ordered == sorted(ordered, reverse=True)
    fresh = recommend.recommend(model, test, 10, exclude=train)
    seen = {(r.user_id, r.page_id) for r in train.collect()}
    assert all((r.user_id, p) not in seen for r in fresh.collect() for p in r.recommended)
    assert all(len(r.recommended) == 10 for r in fresh.collect())


def test_cold_start_rows_drop_and_ids_must_fit(trained, spark):
    _, train, _, model = trained
    pairs = spark.createDataFrame([(1, 2), (999, 2), (1, 999)], "user_id bigint, page_id bigint")
    assert [(r.user_id, r.page_id) for r in recommend.score_interactions(model, pairs).collect()] == [(1, 2)]
    for uid in (2**33, -(2**31) - 1, -(2**63)):
        big = spark.createDataFrame([(uid, 1, 1.0)], "user_id bigint, page_id bigint, rating double")
        with pytest.raises(ValueError, match="32 bits"):
            recommend.fit_als(big)


def test_popularity_baseline(spark):
    hist = spark.createDataFrame([(1, [5, 6, 7]), (2, [6, 5]), (3, [9])], "user_id bigint, page_ids array<bigint>")
    got = {r.user_id: (list(r.recommended), list(r.actual)) for r in recommend.popularity_ranking_inputs(hist).collect()}
    # Training pairs: 1->5, 1->6, 2->6, 3->9; page 6 has two users.
    assert got == {1: ([6, 5, 9], [7]), 2: ([6, 5, 9], [5])}


def test_train_test_partition_the_input(spark):
    df = spark.range(0, 500).select(F.col("id").alias("user_id"), (F.col("id") % 37).alias("page_id"),
                                    F.lit(1.0).alias("rating"))
    train, test = recommend.train_test(df, 0.1, 7)
    assert train.count() + test.count() == 500
    assert train.join(test, ["user_id", "page_id"]).count() == 0
    assert "is_test" not in train.columns


def test_written_factors_are_the_models(spark, small_tables):
    from linkrec.plans import recommend as plans

    model = plans.trained_model(spark, small_tables).model
    written = {(r.side, r.id): r.factors for r in plans.als_factors_export(spark, small_tables).collect()}
    held = {("user", r.id): list(r.features) for r in model.userFactors.collect()}
    held |= {("page", r.id): list(r.features) for r in model.itemFactors.collect()}
    assert written == held and held


def test_exclusions_of_any_length_leave_full_lists(trained, spark):
    _, train, test, model = trained
    users = spark.createDataFrame([(1,), (2,), (4,)], "user_id bigint")
    # Made-up exclusions of very different lengths: none, 3 pages and 50 pages.
    seen = [(2, p) for p in range(1, 4)] + [(4, p) for p in range(1, 51)]
    excluded = spark.createDataFrame(seen, "user_id bigint, page_id bigint")
    full = {r.user_id: r.recommended for r in recommend.recommend(model, users, 60).collect()}
    got = {r.user_id: r.recommended for r in recommend.recommend(model, users, 5, exclude=excluded).collect()}
    assert got == {u: [p for p in full[u] if (u, p) not in seen][:5] for u in (1, 2, 4)}


def test_lists_have_the_scores_of_the_models_own_lists(trained, spark):
    _, _, test, model = trained
    users = test.select("user_id").distinct()
    want = {r.user_id: [x.rating for x in r.recommendations] for r in model.recommendForUserSubset(users, 10).collect()}
    got = recommend.recommend(model, users, 10)
    assert "CartesianProduct" not in got._jdf.queryExecution().toString()
    factors = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    own = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    assert {r.user_id for r in got.collect()} == set(want)
    for r in got.collect():
        assert np.allclose([own[r.user_id] @ factors[p] for p in r.recommended], want[r.user_id], atol=1e-5)


def test_top_inner_products_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    items = rng.normal(size=(900, 6)) * rng.pareto(1.5, (900, 1))
    queries = rng.normal(size=(60, 6))
    queries[7] = 0
    frame = lambda x: spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id bigint, features array<float>")
    excluded = {i: rng.choice(900, 30 * (i % 3)).tolist() for i in range(60)}
    asked = frame(queries).join(spark.createDataFrame(list(excluded.items()), "id bigint, exclude array<bigint>"), "id")
    scores = queries.astype(np.float32) @ items.astype(np.float32).T
    for first_block in (16, 5000):
        got = {r.id: r["items"] for r in top_inner_products(asked, frame(items), 12, first_block).collect()}
        assert len(got) == 60
        for i, found in got.items():
            allowed = np.delete(scores[i], excluded[i])
            assert not set(found) & set(excluded[i]) and len(set(found)) == 12
            assert np.allclose(scores[i][found], np.sort(allowed)[::-1][:12], rtol=1e-4)
    assert [r["items"] for r in top_inner_products(asked, frame(items[:0]), 5).collect()] == [[]] * 60


def test_recommender_job_reports_six_metrics(spark, tmp_out):
    # Made-up histories of two communities, so that held-out pages can be guessed.
    rows = [(u, [p for p in range(1, 241) if (p <= 120) == (u <= 30) and (u * p) % 5]) for u in range(1, 61)]
    write_histories(spark.createDataFrame(rows, "user_id bigint, page_ids array<bigint>"), f"{tmp_out}/histories")
    out = jobs.recommender_job(spark, f"{tmp_out}/histories", rank=4, max_iter=5, factors_out=f"{tmp_out}/factors").output
    got = {r.metric: r.value for r in out.collect()}
    assert len(got) == 6 and all(0 < v <= 1 for v in got.values())
    assert got["recall"] > 0.6  # a list of 100 random pages of 240 finds 0.42
    assert spark.read.text(f"{tmp_out}/factors/users").count() == 48  # users whose number is a multiple of 5 have no page


def test_linked_pages_are_ranked_by_linking_pages(spark):
    pairs = spark.createDataFrame([(1, 10), (1, 11), (2, 12)], "user_id bigint, page_id bigint")
    edges = spark.createDataFrame([(10, 20), (10, 20), (11, 20), (10, 19), (11, 10), (10, 21), (12, 12)], "src bigint, dst bigint")
    got = sorted(tuple(r) for r in recommend.recommend_linked(pairs, edges, 2).collect())
    assert got == [(1, 1, 20, 2), (1, 2, 19, 1)]


def test_scores_take_little_memory():
    """However many queries and items meet in a task, only some of the scores are held at a time."""
    n_items, n_queries = inner_products.LARGEST_BLOCK, 300
    draw = np.random.default_rng(3)
    ids, items = np.arange(n_items), draw.random((n_items, 4), np.float32)
    context = SimpleNamespace(broadcast=lambda value: SimpleNamespace(value=value))
    queries = SimpleNamespace(sparkSession=SimpleNamespace(sparkContext=context), mapInArrow=lambda function, schema: function)
    mine = draw.random((n_queries, 4), np.float32)
    none = [[]] * n_queries
    batch = pa.RecordBatch.from_arrays(
        [pa.array(range(n_queries)), pa.array(mine.tolist(), pa.list_(pa.float32())), pa.array(none, pa.list_(pa.int64())),
         pa.array(none, pa.list_(pa.int64())), pa.array(none, pa.list_(pa.float32()))], ["id", "features", "exclude", "items", "scores"])
    tracemalloc.start()
    try:
        met = list(inner_products._meet_block(queries, ids, items, -1.0, 5)(iter([batch])))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    found = [row for part in met for row in part.column("items").to_pylist()]
    assert found == np.argsort(-(mine @ items.T), axis=1, kind="stable")[:, :5].tolist()
    assert most < 50e6
