"""Readers for page history: MediaWiki history XML and the flat revision TSV.

History XML holds one ``<page>`` element per page with all of its ``<revision>`` children. A page may have
millions of them, so files are not read page by page but revision by revision: a split of a file may start
anywhere inside a page, whose title and id then come from the splits before. Uncompressed and bzip2
files are split; each gzip file is read by one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrec.session import checkpoint_root

_CONTRIBUTOR = T.StructType([
    T.StructField("username", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("ip", T.StringType()),
    T.StructField("_deleted", T.StringType()),
])

_REVISION = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("contributor", _CONTRIBUTOR),
    T.StructField("minor", T.StringType()),
    T.StructField("comment", T.StringType()),
    T.StructField("text", T.StructType([T.StructField("_bytes", T.LongType())])),
])

_PAGE = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("ns", T.IntegerType()),
    T.StructField("id", T.LongType()),
    T.StructField("redirect", T.StructType([T.StructField("_title", T.StringType())])),
])

#: Revisions among which a page header is looked for at a time.
PORTION = 1 << 14

TSV_COLUMNS = ["user_id", "user_name", "page_id", "page_title", "minor", "comment", "bytes", "ts"]


def _page_revisions(spark: SparkSession, path: str) -> DataFrame:
    """``page, r``: every revision with the header of its page.

    The text is cut behind each ``</revision>``. A piece that begins a page holds its header, too; the others
    take the last header before them. Each task passes headers on in file order as it reads, so revisions are neither
    sorted nor moved; only the last header of each split is looked up for the splits after it. The parsed pieces are
    written once to the checkpoint folder.
    """
    checkpoint_root(spark)
    options = {"ignoreSurroundingSpaces": "false"}
    before = F.substring_index("value", "<revision>", 1)
    header = F.concat(F.lit("<page>"), F.substring_index(before, "<page>", -1), F.lit("</page>"))
    revision = F.concat(F.lit("<revision>"), F.substring_index("value", "<revision>", -1), F.lit("</revision>"))
    parsed = spark.read.option("lineSep", "</revision>").text(path).where(F.contains("value", F.lit("<revision>"))).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"),
        F.when(F.contains(before, F.lit("<page>")), F.from_xml(header, _PAGE, options)).alias("page"),
        F.from_xml(revision, _REVISION, options).alias("r")).checkpoint()
    ends = parsed.groupBy("file", "split").agg(
        F.min("at").alias("at"), F.max(F.when(F.col("page").isNotNull(), F.struct("at", "page")))["page"].alias("page"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("at", F.struct(F.last("page", ignorenulls=True).over(earlier).alias("page")).alias("carried")).checkpoint()
    known = F.when(F.col("page").isNotNull(), F.struct("page")).otherwise(F.col("carried"))
    return parsed.join(F.broadcast(carried), "at", "left").select(known.alias("header"), "r").mapInArrow(
        _pass_headers_on(PORTION), T.StructType([T.StructField("page", _PAGE), T.StructField("r", _REVISION)]))


def _pass_headers_on(portion: int):
    """A function that gives each row the last header at or before it, ``portion`` rows at a time."""
    def pass_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for whole in batches:
            for start in range(0, len(whole), portion):
                batch = whole.slice(start, portion)
                header = batch.column("header")
                header = pa.concat_arrays([pa.nulls(1, header.type) if last is None else last, header])
                known = header.is_valid().to_numpy(zero_copy_only=False)
                header = header.take(pa.array(np.maximum.accumulate(np.where(known, np.arange(len(header)), 0))))
                last = header.slice(len(header) - 1)
                yield pa.RecordBatch.from_arrays([header.slice(1).field("page"), batch.column("r")], ["page", "r"])

    return pass_on


def read_revision_xml(spark: SparkSession, path: str) -> DataFrame:
    """One row per revision of an article (namespace 0) that has a visible contributor.

    Columns: ``rev_id, user_id, user_name, page_id, page_title, minor, comment, bytes, ts``.
    ``user_name`` is the IP address for anonymous edits (whose ``user_id`` is null),
    ``page_title`` is the redirect target when the page is a redirect, ``minor`` is true
    when a ``<minor/>`` element is present, and ``ts`` is a timestamp.
    """
    revs = _page_revisions(spark, path).where(F.col("page.ns") == 0).select(
        F.col("page.id").alias("page_id"), F.coalesce("page.redirect._title", "page.title").alias("page_title"), "r")
    c = F.col("r.contributor")
    return revs.where(c.isNotNull() & c["_deleted"].isNull()).select(
        F.col("r.id").alias("rev_id"),
        c["id"].alias("user_id"),
        F.coalesce(c["username"], c["ip"]).alias("user_name"),
        "page_id",
        "page_title",
        F.col("r.minor").isNotNull().alias("minor"),
        F.col("r.comment").alias("comment"),
        F.col("r.text._bytes").alias("bytes"),
        F.to_timestamp(F.trim(F.col("r.timestamp")), "yyyy-MM-dd'T'HH:mm:ssXXX").alias("ts"),
    )


def _tsv_number(c):
    return F.when(c == "None", F.lit(None).cast("bigint")).otherwise(c.cast("bigint"))


def read_revisions_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless revision TSV: user_id, user_name, page_id, page_title, minor, comment,
    bytes and epoch seconds, one revision per line.

    Quote characters carry no meaning (a comment may open a quote without swallowing later
    fields). ``None`` in a number column is null; text columns keep ``None`` as text, since the
    format cannot tell it from a null. ``minor`` is ``True`` or ``False``. A line without
    exactly eight fields fails the job.
    """
    f = F.split(F.col("value"), "\t", -1)
    lines = spark.read.text(path).where(F.col("value") != "")
    checked = F.when(
        F.size(f) != len(TSV_COLUMNS),
        F.raise_error(F.concat(F.lit("malformed revision line, expected 8 tab-separated fields: "), F.col("value"))),
    ).otherwise(F.get(f, 0))
    return lines.select(
        _tsv_number(checked).alias("user_id"),
        F.get(f, 1).alias("user_name"),
        _tsv_number(F.get(f, 2)).alias("page_id"),
        F.get(f, 3).alias("page_title"),
        F.when(F.get(f, 4) == "True", True).when(F.get(f, 4) == "False", False).alias("minor"),
        F.get(f, 5).alias("comment"),
        _tsv_number(F.get(f, 6)).alias("bytes"),
        F.timestamp_seconds(_tsv_number(F.get(f, 7))).alias("ts"),
    )
