"""From raw documents to a training mixture: each stage reads what the one before has written.

``STAGES`` lists the stages in order. A stage takes the session, the documents and the folder of
the other tables, and returns the documents it keeps; the last one adds their training order. Stages that read
texts in Python make the session hand them over in smaller batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrec.llm import decontaminate, exact_dedup, mixing, near_dedup, toxicity
from linkrec.llm.queries import toxicity_model
from linkrec.llm.rows import unused
from linkrec.session import limit_batches, scratch_path
from linkrec.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier trained on ``labels`` does not reject; empty and null texts stay."""
    limit_batches(spark)
    return toxicity.drop_toxic(docs, toxicity_model(spark, docs, tables_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text; rows that repeat both id and text count as one."""
    return exact_dedup.drop_copies(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates; texts without words stay."""
    limit_batches(spark)
    return near_dedup.drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that do not repeat passages of ``benchmark``; all if that is empty."""
    limit_batches(spark)
    return decontaminate.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with their training order; a null source is one of its own."""
    size = unused(docs, "n_bytes")
    sized = docs.withColumn(size, F.octet_length("text").cast("bigint"))
    return mixing.mix_sources(sized, size_column=size).drop(size)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact copies", remove_copies),
    ("near duplicates", remove_near_duplicates),
    ("benchmark passages", remove_benchmark_passages),
    ("mixture", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mixture of ``documents``; stages are written under the checkpoint folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
