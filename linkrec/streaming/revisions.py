"""Streaming jobs over arriving revisions (a folder of Parquet files).

All jobs keep their progress in a checkpoint folder, so a stopped job resumes where it
left off, and none uses a watermark: late revisions are never dropped. Exactly-once output
comes from the file sink's commit log (appends) or from writes keyed by the micro-batch id
(upserts), which a replayed batch repeats without duplicating anything.

State. De-duplication by revision id and by (user, page) keeps one key per distinct value
in the state store; at scale, configure the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) so that state lives on local disk
rather than on the JVM heap.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkrec.operators import editors
from linkrec.session import filesystem
from linkrec.streaming import history_store


def parquet_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                   schema=None) -> DataFrame:
    """Rows arriving as Parquet files under the folder ``source`` (or one file).

    Without ``schema`` the schema is taken from the files already present.
    """
    reader = spark.readStream.schema(schema or spark.read.parquet(source).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, p = filesystem(spark, source)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        # A plain file path is taken as the source folder itself; a one-name glob in its
        # parent folder reads just that file.
        source = f"{p.getParent().toString()}/{{{p.getName()}}}"
    return reader.parquet(source)


def revision_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                    schema=None) -> DataFrame:
    """Revisions arriving as Parquet files under ``source``."""
    return parquet_stream(spark, source, max_files_per_trigger, schema)


def _start(writer, checkpoint: str, available_now: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def revision_stream_job(spark: SparkSession, source: str, output: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True,
                        **filter_options) -> StreamingQuery:
    """Append kept revisions (as in ``filter_revisions``) to the Parquet table ``output``.

    A revision id already written is never written again, whatever batch it arrives in.
    """
    revs = revision_stream(spark, source, max_files_per_trigger)
    kept = editors.filter_revisions(revs, distinct=False, **filter_options).dropDuplicates(["rev_id"])
    writer = kept.writeStream.format("parquet").outputMode("append").option("path", output)
    return _start(writer, checkpoint, available_now)


def heavy_editor_stream_job(spark: SparkSession, source: str, output: str, checkpoint: str,
                            max_pages: int = editors.DEFAULT_MAX_PAGES, max_files_per_trigger: int | None = None,
                            available_now: bool = True, **filter_options) -> StreamingQuery:
    """Maintain each editor's distinct-page count and record editors above ``max_pages``.

    State holds each distinct (user, page) once and a count per user. Every micro-batch
    writes the updated counts above the limit to a new folder
    ``output/batch_id=<id>/attempt=<random>``; a replayed batch writes the same rows again
    beside them, which changes nothing, because :func:`read_heavy_editors` keeps each
    user's largest count and counts only grow.
    """
    revs = revision_stream(spark, source, max_files_per_trigger)
    kept = editors.filter_revisions(revs, distinct=False, **filter_options)
    counts = kept.select("user_id", "page_id").dropDuplicates(["user_id", "page_id"]).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_pages"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        heavy = batch.where(F.col("n_pages") > max_pages).select("user_id", "n_pages")
        heavy.write.mode("errorifexists").parquet(
            f"{output.rstrip('/')}/batch_id={batch_id}/attempt={uuid.uuid4().hex[:12]}")

    writer = counts.writeStream.outputMode("update").foreachBatch(write_batch)
    return _start(writer, checkpoint, available_now)


def read_heavy_editors(spark: SparkSession, output: str) -> DataFrame:
    """``user_id, n_pages``: the latest (largest) count of every recorded heavy editor."""
    fs, p = filesystem(spark, output)
    if not fs.exists(p):
        return spark.createDataFrame([], "user_id bigint, n_pages bigint")
    recorded = spark.read.parquet(output).select("user_id", "n_pages")
    return recorded.groupBy("user_id").agg(F.max("n_pages").alias("n_pages"))


def history_stream_job(spark: SparkSession, source: str, store: str, checkpoint: str,
                       max_pages: int = editors.DEFAULT_MAX_PAGES, max_files_per_trigger: int | None = None,
                       available_now: bool = True, **filter_options) -> StreamingQuery:
    """Merge every micro-batch of revisions into the history store at ``store``.

    After each batch the store equals a batch rebuild over all revisions seen: late rows
    move pages earlier, editors who pass ``max_pages`` are removed, and replays or repeated
    rows change nothing. Read it with :func:`history_store.read_histories_store`.
    """
    revs = revision_stream(spark, source, max_files_per_trigger)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        history_store.upsert_histories(batch.sparkSession, store, batch, max_pages, **filter_options)

    writer = revs.writeStream.foreachBatch(merge_batch)
    return _start(writer, checkpoint, available_now)
