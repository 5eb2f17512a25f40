import pytest

from linkrec.operators import editors
from linkrec.plans import jobs
from linkrec.sources.histories import read_histories
from linkrec.streaming import history_store
from tests.revision_rows import REVISIONS, SCHEMA, rev, ts


@pytest.fixture(scope="module")
def revs(spark):
    return spark.createDataFrame(REVISIONS, SCHEMA)


def hist(df):
    return {r.user_id: list(r.page_ids) for r in df.collect()}


def test_filter_rules(revs):
    kept = editors.filter_revisions(revs)
    assert sorted(r.rev_id for r in kept.collect()) == [1, 2, 3, 10, 11, 12, 13, 14]
    titles = {r.rev_id: r.title for r in kept.collect()}
    assert titles[10] == "Beta"
    assert editors.filter_revisions(revs, distinct=False).count() == 9


def test_heavy_editors_and_histories(revs):
    kept = editors.filter_revisions(revs)
    assert [tuple(r) for r in editors.heavy_editors(kept, 2).collect()] == [(10, 3)]
    assert hist(editors.edit_histories(kept, 2)) == {7: [2, 1], 9: [2, 4]}
    assert hist(editors.unique_edit_histories(kept, 2)) == {7: [2, 1]}
    assert hist(editors.unique_edit_histories(kept, 2, max_repeats=0)) == {}
    assert sorted(tuple(r) for r in editors.editor_activity_histogram(kept).collect()) == [(2, 2), (3, 1)]
    minor = editors.filter_revisions(revs, minor=True)
    assert hist(editors.edit_histories(minor, 2)) == {7: [3]}
    pos = sorted((r.user_id, r.page_id, r.position) for r in editors.edit_history_positions(kept, 2).collect())
    assert pos == [(7, 1, 2), (7, 2, 1), (9, 2, 1), (9, 4, 2)]


def test_bounded_sets(revs):
    kept = editors.filter_revisions(revs)
    assert hist(editors.bounded_edit_sets(kept, 2, 3, 10)) == {7: [1, 2], 10: [1, 2, 3]}


def test_approx_heavy_editors(spark):
    rows = [rev(i, 5, "Big", i, False, 90, 1451606400 + i) for i in range(1, 1301)]
    rows += [rev(2000 + i, 6, "Mid", i, False, 90, 1451606400) for i in range(1, 801)]
    got = {r.user_id: r.n_pages for r in editors.approx_heavy_editors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {5} and abs(got[5] - 1300) <= 130


def test_upsert_equals_rebuild(spark, revs, tmp_out):
    store = f"{tmp_out}/store"
    old = [r for r in REVISIONS if r[0] <= 9]
    # A late edit of page 3 by user 9, older than the user's other edits, and user 10's edits.
    new = [r for r in REVISIONS if r[0] > 9] + [rev(30, 9, "Cy", 3, False, 90, 1451600000)]
    history_store.upsert_histories(spark, store, spark.createDataFrame(old, SCHEMA), 2)
    history_store.upsert_histories(spark, store, spark.createDataFrame(new, SCHEMA), 2)
    every = spark.createDataFrame(REVISIONS + new[-1:], SCHEMA)
    rebuilt = hist(editors.edit_histories(editors.filter_revisions(every), 2))
    assert hist(history_store.read_histories_store(spark, store)) == rebuilt == {7: [2, 1]}
    n_rows = spark.read.parquet(store).count()
    assert history_store.upsert_histories(spark, store, spark.createDataFrame(new, SCHEMA), 2) == 0
    assert hist(history_store.read_histories_store(spark, store)) == rebuilt
    assert spark.read.parquet(store).count() == n_rows  # the repeated merge adds none
    heavy = {r.user_id for r in history_store.read_store(spark, store).where("heavy").collect()}
    assert heavy == {9, 10}


def test_history_job_writes_json_and_counts(spark, revs, tmp_out):
    with pytest.raises(ValueError):
        jobs.edit_history_job(revs, "")
    result = jobs.edit_history_job(revs, f"{tmp_out}/h", max_pages=2)
    assert hist(read_histories(spark, f"{tmp_out}/h")) == {7: [2, 1], 9: [2, 4]}
    assert {r.name: r.n for r in result.counts.collect()} == {"kept_revisions": 8, "heavy_editors": 1}
    with pytest.raises(Exception):
        jobs.edit_history_job(revs, f"{tmp_out}/h")


def test_merge_writes_only_changed_users(spark, tmp_out):
    store = f"{tmp_out}/histories"
    assert history_store.upsert_histories(spark, store, spark.createDataFrame(REVISIONS, SCHEMA), 3) == 3
    late = [rev(50, 7, "Ann", 9, False, 90, 1451600000)]
    assert history_store.upsert_histories(spark, store, spark.createDataFrame(late, SCHEMA), 3) == 1
    want = {7: [9, 2, 1], 9: [2, 4], 10: [1, 2, 3]}
    assert spark.read.parquet(store).count() == 4 and hist(history_store.read_histories_store(spark, store)) == want
    history_store.write_rows(history_store.read_store(spark, store), f"{tmp_out}/compact")
    assert hist(history_store.read_histories_store(spark, f"{tmp_out}/compact")) == want


def test_stored_and_new_histories_meet_in_one_join(spark, capsys):
    """Every sort of a task holds memory of its own, so the number of joins decides how much a merge takes."""
    at = lambda *pages: [(ts(1451606400 + when), page) for when, page in pages]
    store = spark.createDataFrame([(1, False, at((5, 10), (6, 11))), (2, True, []), (3, False, at((5, 10))), (4, False, at((1, 1)))],
                                  history_store.USER_SCHEMA)
    pairs = [(1, 11, 1), (1, 10, 9), (2, 12, 1), (3, 11, 1), (3, 12, 2), (3, None, 3), (5, 7, 2), (5, None, 1), *((6, i, i) for i in range(4))]
    pairs = spark.createDataFrame([(u, p, ts(1451606400 + when)) for u, p, when in pairs], "user_id bigint, page_id bigint, first_ts timestamp")
    merged = history_store.merged_histories(store, history_store.batch_histories(pairs, 3).checkpoint(), 3)
    assert {r.user_id: (r.heavy, [p.page_id for p in r.pages], r.changed) for r in merged.collect()} == {
        1: (False, [11, 10], True), 3: (True, [], True), 5: (False, [None, 7], True), 6: (True, [], True)}
    again = history_store.merged_histories(merged.select("user_id", "heavy", "pages"), merged.select("user_id", "heavy", "pages"), 3)
    assert {(r.user_id, r.changed) for r in again.collect()} == {(1, False), (5, False)}
    capsys.readouterr()
    merged.explain()
    assert capsys.readouterr().out.partition("Initial Plan")[0].count("Join ") == 1


def test_drop_heavy_editors_defaults(revs):
    kept = editors.filter_revisions(revs)
    assert sorted({r.user_id for r in editors.drop_heavy_editors(kept, max_pages=2).collect()}) == [7, 9]
