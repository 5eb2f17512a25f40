from linkrec.operators import editors, links
from linkrec.streaming import history_store
from linkrec.streaming import links as link_streams
from linkrec.streaming import revisions as streams
from tests.fixtures import PAGE_SCHEMA, PAGELINK_SCHEMA, PAGELINKS, PAGES, REDIRECT_SCHEMA, REDIRECTS, frame
from tests.revision_rows import REVISIONS, SCHEMA, rev


def _drop(spark, rows, folder, name):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def _source(spark, root):
    src = f"{root}/source"
    _drop(spark, REVISIONS[:6], src, "part1")
    _drop(spark, REVISIONS[6:12], src, "part2")
    _drop(spark, REVISIONS[12:], src, "part3")
    return f"{src}/*"


LATE = [rev(3, 7, "Ann", 2, False, 90, 1451606600), rev(40, 7, "Ann", 5, False, 90, 1451600000),
        rev(41, 9, "Cy", 6, False, 90, 1451606400)]


def test_revision_stream_resumes_without_duplicates(spark, tmp_out):
    src = _source(spark, tmp_out)
    out, ck = f"{tmp_out}/out", f"{tmp_out}/ck"
    streams.revision_stream_job(spark, src, out, ck, max_files_per_trigger=1).awaitTermination()
    assert sorted(r.rev_id for r in spark.read.parquet(out).collect()) == [1, 2, 3, 10, 11, 12, 13, 14]
    # More files arrive: a repeated revision and a late one; the job restarts from its checkpoint.
    _drop(spark, LATE, f"{tmp_out}/source", "part4")
    streams.revision_stream_job(spark, src, out, ck, max_files_per_trigger=1).awaitTermination()
    every = spark.createDataFrame(REVISIONS + LATE, SCHEMA)
    want = sorted(r.rev_id for r in editors.filter_revisions(every).collect())
    assert sorted(r.rev_id for r in spark.read.parquet(out).collect()) == want


def test_heavy_and_history_streams_match_batch(spark, tmp_out):
    src = _source(spark, tmp_out)
    streams.heavy_editor_stream_job(spark, src, f"{tmp_out}/heavy", f"{tmp_out}/ck1", max_pages=1,
                                    max_files_per_trigger=1).awaitTermination()
    streams.history_stream_job(spark, src, f"{tmp_out}/store", f"{tmp_out}/ck2", max_pages=2,
                               max_files_per_trigger=1).awaitTermination()
    _drop(spark, LATE, f"{tmp_out}/source", "part4")
    streams.heavy_editor_stream_job(spark, src, f"{tmp_out}/heavy", f"{tmp_out}/ck1", max_pages=1,
                                    max_files_per_trigger=1).awaitTermination()
    streams.history_stream_job(spark, src, f"{tmp_out}/store", f"{tmp_out}/ck2", max_pages=2,
                               max_files_per_trigger=1).awaitTermination()
    kept = editors.filter_revisions(spark.createDataFrame(REVISIONS + LATE, SCHEMA))
    want_heavy = sorted(tuple(r) for r in editors.heavy_editors(kept, 1).collect())
    assert sorted(tuple(r) for r in streams.read_heavy_editors(spark, f"{tmp_out}/heavy").collect()) == want_heavy
    want = {r.user_id: list(r.page_ids) for r in editors.edit_histories(kept, 2).collect()}
    got = {r.user_id: list(r.page_ids) for r in history_store.read_histories_store(spark, f"{tmp_out}/store").collect()}
    assert got == want and 7 not in got and 9 not in got


def test_link_stream(spark, tmp_out):
    src = f"{tmp_out}/links"
    for i in range(3):
        frame(spark, PAGELINKS[i::3], PAGELINK_SCHEMA).coalesce(1).write.parquet(f"{src}/p{i}")
    pages, redirects = frame(spark, PAGES, PAGE_SCHEMA), frame(spark, REDIRECTS, REDIRECT_SCHEMA)
    link_streams.link_edge_stream_job(spark, f"{src}/*", pages, redirects, f"{tmp_out}/out", f"{tmp_out}/ck",
                                      max_files_per_trigger=1).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{tmp_out}/out").collect())
    want = sorted(tuple(r) for r in links.article_graph(frame(spark, PAGELINKS, PAGELINK_SCHEMA), pages, redirects).collect())
    assert got == want
