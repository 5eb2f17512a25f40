"""A stored link graph that is brought up to date by its changes.

The store is an ordinary Parquet table that is only appended to. Each row says by how much the number of edges
``src, dst`` grew or shrank, so the sum over a pair's rows is its present number. A refresh compares the new edges
with the present ones and appends the differences. If it is cut short, the next one finds what is still missing. One
writer at a time is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrec.session import checkpoint_root, filesystem

SCHEMA = "src bigint, dst bigint, change bigint"


def _changes(spark: SparkSession, path: str) -> DataFrame:
    fs, place = filesystem(spark, path)
    return spark.read.schema(SCHEMA).parquet(path) if fs.exists(place) else spark.createDataFrame([], SCHEMA)


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """``src, dst``: the present edges, as many rows for a pair as it has edges."""
    present = _changes(spark, path).groupBy("src", "dst").agg(F.sum("change").alias("n")).where("n > 0")
    return present.select("src", "dst", F.explode(F.sequence(F.lit(1), "n")).alias("i")).drop("i")


def refresh(edges: DataFrame, path: str) -> DataFrame:
    """Make the store at ``path`` hold ``edges``; returns ``src, dst, n_old, n_new`` of the pairs that changed."""
    spark = edges.sparkSession
    checkpoint_root(spark)
    old = _changes(spark, path).select("src", "dst", F.col("change").alias("n_old"), F.lit(0).alias("n_new"))
    new = edges.select("src", "dst", F.lit(0).alias("n_old"), F.lit(1).alias("n_new"))
    changed = old.unionByName(new).groupBy("src", "dst").agg(
        F.sum("n_old").alias("n_old"), F.sum("n_new").alias("n_new")).where("n_old <> n_new").checkpoint()
    if not changed.isEmpty():
        changed.select("src", "dst", (F.col("n_new") - F.col("n_old")).alias("change")).write.mode("append").parquet(path)
    return changed
