import os
import random
from collections import Counter

import numpy as np
import pandas as pd

from linkrec.operators.comparison import compare_places, compare_recommenders, hold_out_last, popular_places, redrawn_bounds
from linkrec.plans import recommend
from tests.oracle import assert_same

POSITIONS = "user_id bigint, page_id bigint, position int"


def test_popular_places_equal_written_out_lists(spark):
    draw = random.Random(3)
    history = {u: list(dict.fromkeys(int(draw.paretovariate(0.6)) % 50 for _ in range(draw.randint(1, 25)))) for u in range(60)}
    rows = [(u, p, i + 1) for u, pages in history.items() for i, p in enumerate(pages)]
    train, held = hold_out_last(spark.createDataFrame(rows, POSITIONS))
    own = {u: pages[:-1] if len(pages) > 1 else pages for u, pages in history.items()}
    users = Counter(p for pages in own.values() for p in pages)
    want = {}
    for u, pages in history.items():
        listed = [p for p in sorted(users, key=lambda p: (-users[p], p)) if p not in own[u]][:8]
        if len(pages) > 1 and pages[-1] in listed:
            want[u] = listed.index(pages[-1]) + 1
    got = popular_places(train, held, 8).collect()
    assert {r.user_id: r.place for r in got} == want and len(got) == len(want) > 10


def test_bounds_cover_the_true_gain():
    draw, covered = np.random.default_rng(1), 0
    for sample in range(300):
        gains = draw.choice([-1.0, 0.0, 1.0], size=400, p=[0.2, 0.5, 0.3])  # a true mean gain of 0.1
        values, n_users = np.unique(gains, return_counts=True)
        found = redrawn_bounds(pd.DataFrame({"gain": values, "n_users": n_users}), ["gain"], 1000, sample).iloc[0]
        covered += found.low <= 0.1 <= found.high
    assert 0.91 <= covered / 300 <= 0.98


def test_bounds_do_not_depend_on_the_order_of_rows(spark):
    rows = [(i, i % 7 + 1 if i % 3 else None, i % 5 + 1 if i % 2 else None) for i in range(200)]
    frame = spark.createDataFrame(rows, "user_id bigint, old int, new int")
    one, two = (sorted(compare_places(f, "old", ["new"], 10).collect()) for f in (frame, frame.orderBy("new").repartition(7)))
    assert [(r.metric, r.new_low, r.new_high) for r in one] == [(r.metric, r.new_low, r.new_high) for r in two]
    assert [r.metric for r in one] == ["hit_rate", "ndcg_at_10"]
    assert one[0].n_users == 200 and one[0].new == 0.5 and all(r.new_low < r.new - r.old < r.new_high for r in one)


def test_popular_and_linked_rates_equal_sql(spark, data_root):
    for folder in ("sf0.001", "odd"):
        tables = os.path.join(data_root, folder)
        rates = recommend.recommender_comparison_job(spark, tables).select("metric", "n_users", "popularity", "links")
        assert_same(rates, tables, recommend.POPULAR_AND_LINKED_RATES_SQL)


def test_without_histories(spark):
    none = compare_recommenders(spark.createDataFrame([], POSITIONS), spark.createDataFrame([], "src bigint, dst bigint"))
    assert {tuple(r)[1:] for r in none.collect()} == {(0, 0.0, 0.0, 0.0, None, None, None, None)}
