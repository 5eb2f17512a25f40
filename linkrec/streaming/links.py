"""Streaming article graph: link rows arriving as Parquet files, resolved against page tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linkrec.operators import links
from linkrec.streaming.revisions import parquet_stream


def link_edge_stream_job(spark: SparkSession, source: str, pages: DataFrame, redirects: DataFrame, output: str,
                         checkpoint: str, title_mode: str = "exact", max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Append ``src, dst`` edges for arriving links to the Parquet table ``output``.

    The title index is a static frame joined to each micro-batch (re-read every batch, so
    it follows the current page and redirect tables); links whose title matches nothing
    are dropped, not held back.
    """
    arriving = parquet_stream(spark, source, max_files_per_trigger)
    edges = links.article_graph(arriving, pages, redirects, title_mode)
    writer = edges.writeStream.format("parquet").outputMode("append").option("path", output).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
