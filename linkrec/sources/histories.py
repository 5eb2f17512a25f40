"""Reader for stored editor histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

HISTORY_SCHEMA = "userId bigint, pageIds array<bigint>"


def read_histories(spark: SparkSession, path: str) -> DataFrame:
    """``user_id, page_ids`` from JSON lines with keys ``userId`` and ``pageIds``; order kept."""
    raw = spark.read.schema(HISTORY_SCHEMA).json(path)
    return raw.selectExpr("userId AS user_id", "pageIds AS page_ids")
