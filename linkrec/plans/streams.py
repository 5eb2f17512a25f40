"""Streaming queries over the tables folder: each table file is read as a stream source.

Each query runs its stream until all available input is processed (an available-now
trigger), into fresh output and checkpoint folders under the session's checkpoint folder,
and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrec.operators import editors
from linkrec.plans.editors import EDIT_HISTORY_SQL, FILTERED_REVISIONS_SQL, HEAVY_EDITORS_SQL
from linkrec.plans.links import ARTICLE_EDGES_SQL
from linkrec.session import scratch_path
from linkrec.sources.tables import pages_table, redirects_table
from linkrec.streaming import history_store
from linkrec.streaming import links as link_streams
from linkrec.streaming import revisions as revision_streams

REVISION_STREAM_JOB_SQL = FILTERED_REVISIONS_SQL
STREAMING_HEAVY_EDITORS_SQL = HEAVY_EDITORS_SQL
STREAMING_EDIT_HISTORIES_SQL = EDIT_HISTORY_SQL
STREAMING_ARTICLE_GRAPH_SQL = ARTICLE_EDGES_SQL


def _table(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def revision_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the revision table through the revision filter into an appended table."""
    work = scratch_path(spark, "revision-stream")
    q = revision_streams.revision_stream_job(spark, _table(tables_dir, "revision"), f"{work}/out", f"{work}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{work}/out").select(*editors.REVISION_COLUMNS)


def streaming_heavy_editors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy editors maintained from the revision table read as a stream."""
    work = scratch_path(spark, "heavy-editor-stream")
    q = revision_streams.heavy_editor_stream_job(spark, _table(tables_dir, "revision"), f"{work}/out",
                                                 f"{work}/checkpoint")
    q.awaitTermination()
    return revision_streams.read_heavy_editors(spark, f"{work}/out")


def streaming_edit_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Editor histories maintained from the revision table read as a stream."""
    work = scratch_path(spark, "history-stream")
    q = revision_streams.history_stream_job(spark, _table(tables_dir, "revision"), f"{work}/store",
                                            f"{work}/checkpoint")
    q.awaitTermination()
    return history_store.read_histories_store(spark, f"{work}/store")


def streaming_article_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article edges for the link table read as a stream, against the page and redirect tables."""
    work = scratch_path(spark, "link-stream")
    q = link_streams.link_edge_stream_job(
        spark, _table(tables_dir, "en_pagelink"), pages_table(spark, tables_dir), redirects_table(spark, tables_dir),
        f"{work}/out", f"{work}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{work}/out").select("src", "dst")
