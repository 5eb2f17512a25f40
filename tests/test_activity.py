import os
from datetime import date

from linkrec.operators import activity
from linkrec.plans import editors
from linkrec.plans.editors import FILTERED_REVISIONS_SQL
from tests.oracle import duck

ROLLING_SQL = f"""
WITH k AS (SELECT DISTINCT user_id, page_id, CAST(date_trunc('month', ts) AS DATE) AS m
           FROM ({FILTERED_REVISIONS_SQL.replace('revision', 'fr_revision')})),
e AS (SELECT DISTINCT user_id, m FROM k)
SELECT e.user_id, e.m, count(DISTINCT page_id) FROM e JOIN k ON k.user_id = e.user_id
AND k.m <= e.m AND k.m > e.m - INTERVAL 12 MONTH GROUP BY ALL
"""


def test_rolling_years_lie_near_the_exact_numbers(spark, data_root):
    for folder in ("sf0.01", "odd"):
        tables = os.path.join(data_root, folder)
        want = {(u, date.fromisoformat(str(m)[:10])): n for u, m, n in duck(tables).execute(ROLLING_SQL).fetchall()}
        got = {(r.user_id, r.month): r.n_pages for r in editors.editor_period_activity(spark, tables).collect()}
        assert got.keys() == want.keys() and max(want.values()) > 200
        assert all(abs(got[k] - n) <= 0.1 * n and (n >= 10 or got[k] == n) for k, n in want.items())


def test_any_run_of_months(spark):
    rows = [(1, 10, "2020-01-31 23:59:59"), (1, 10, "2020-02-01 00:00:00"), (1, 11, "2020-03-05 00:00:00"), (2, 10, "2021-01-01 00:00:00")]
    revs = spark.createDataFrame(rows, "user_id bigint, page_id bigint, ts string").selectExpr("user_id", "page_id", "to_timestamp(ts) AS ts")
    monthly = activity.monthly_pages(revs)
    count = lambda *period: {r.user_id: r.n_pages for r in activity.pages_in_period(monthly, *period).collect()}
    assert count("2020-01", "2020-02") == {1: 1} and count("2020-02", "2020-03") == {1: 2} and count("2020-01", "2021-12") == {1: 2, 2: 1}
