"""Typed views of wiki tables stored as Parquet, one ``<name>.parquet`` per table in a folder.

Each view selects only the columns the jobs use, so Parquet scans read no other column,
and converts the stored integer redirect flag to a boolean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def pages_table(spark: SparkSession, tables_dir: str, name: str = "en_page") -> DataFrame:
    """``page_id, ns, title, is_redirect`` with ``is_redirect`` true when the stored flag is > 0."""
    t = read_table(spark, tables_dir, name)
    return t.select("page_id", "ns", "title", (F.col("is_redirect") > 0).alias("is_redirect"))


def redirects_table(spark: SparkSession, tables_dir: str, name: str = "en_redirect") -> DataFrame:
    return read_table(spark, tables_dir, name).select("page_id", "ns", "title")


def pagelinks_table(spark: SparkSession, tables_dir: str, name: str = "en_pagelink") -> DataFrame:
    return read_table(spark, tables_dir, name).select("src", "ns", "title", "src_ns")


def categorylinks_table(spark: SparkSession, tables_dir: str, name: str = "en_categorylink") -> DataFrame:
    return read_table(spark, tables_dir, name).select("page_id", "category")


def revisions_table(spark: SparkSession, tables_dir: str, name: str = "revision") -> DataFrame:
    return read_table(spark, tables_dir, name).select(
        "rev_id", "page_id", "page_ns", "page_title", "redirect_title", "user_id", "user_name",
        "user_deleted", "minor", "comment", "bytes", "ts",
    )


def edges_table(spark: SparkSession, tables_dir: str, name: str = "link_edge") -> DataFrame:
    return read_table(spark, tables_dir, name).select("src", "dst")


def wikidata_table(spark: SparkSession, tables_dir: str, name: str = "wikidata_item") -> DataFrame:
    """``entity_id, sitelinks`` with sitelinks as a site -> title map."""
    t = read_table(spark, tables_dir, name)
    return t.select("entity_id", F.transform_values("sitelinks", lambda k, v: v["title"]).alias("sitelinks"))
