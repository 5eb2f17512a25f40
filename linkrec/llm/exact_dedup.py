"""Exact de-duplication of texts, with DataFrame functions only.

Texts are equal when they are identical after every run of ASCII white space has become one
space. Groups of copies are found in three steps that all compare whole texts, so equal
digests of different texts could never merge two groups:

1. every task reduces its own rows (the partial aggregate before the first shuffle);
2. rows of one digest are merged in ``salts`` separate portions, so that a text that makes up
   a third of the corpus is not one task's work;
3. the winners of the portions, at most ``salts`` for a text, are merged.

A null text counts as empty. Of equal texts the row with the smallest id stays; a row without
an id stays only where no copy has one. Rows that repeat both id and text are one document:
they share the verdict, and ``drop_copies`` leaves one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrec.llm.rows import id_key, unused

SALTS = 16

#: The same result as ``find_copies``, for checking it on small tables.
FIND_COPIES_SQL = r"""
WITH t AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body FROM documents
)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = min(doc_id) OVER w AS kept, sha256(body) AS text_sha256
FROM t WINDOW w AS (PARTITION BY body)
"""


def one_spaced(text: str) -> Column:
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    body = docs.select(F.col(id_column).alias("doc_id"), one_spaced(text_column).alias("body"))
    return body.withColumns({"text_sha256": F.sha2("body", 256), "check": F.xxhash64("body")})


def copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                salts: int = SALTS) -> DataFrame:
    """``text_sha256, check, keep_id, group_size`` for every distinct text."""
    salted = _keyed(docs, id_column, text_column).withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)))
    portions = salted.groupBy("text_sha256", "check", "body", "salt").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return portions.groupBy("text_sha256", "check", "body").agg(
        F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")).drop("body")


def find_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                salts: int = SALTS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    members = _keyed(docs, id_column, text_column).drop("body")
    return members.join(copy_groups(docs, id_column, text_column, salts), ["text_sha256", "check"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                salts: int = SALTS) -> DataFrame:
    """The rows that stay, with all their columns."""
    sha, key = unused(docs, "sha"), unused(docs, "key")
    groups = copy_groups(docs, id_column, text_column, salts).select(
        F.col("text_sha256").alias(sha), id_key("keep_id").alias(key))
    rows = docs.withColumns({sha: F.sha2(one_spaced(text_column), 256), key: id_key(id_column)})
    return rows.join(groups, [sha, key], "left_semi").dropDuplicates([sha, key]).drop(sha, key)
