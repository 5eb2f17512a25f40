"""Ready-made runs of the corpus operators over a folder of tables, ``<name>.parquet`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrec.llm import (
    byte_bpe, decontaminate, exact_dedup, hard_negatives, licenses, main_text, mixing, near_dedup, pseudonyms,
    ranked_search, token_counts, toxicity,
)
from linkrec.sources.tables import read_table


def held_out():
    """Rows whose labels are kept for evaluation: a third, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> toxicity.ToxicityModel:
    return toxicity.train(docs, read_table(spark, tables_dir, "labels").where(~held_out()))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity_model(spark, docs, tables_dir)
    return docs.select("doc_id", held_out().alias("held_out"), toxicity.score("text", model).alias("score")).withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats passages of benchmark items."""
    found = decontaminate.find_contamination(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents on shingles of four words."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"), size=4).drop("text_key")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and the one that stays."""
    return exact_dedup.find_copies(read_table(spark, tables_dir, "documents"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training order of all documents with sources mixed to tempered weights."""
    docs = read_table(spark, tables_dir, "documents")
    sized = docs.select("doc_id", "source", F.octet_length("text").cast("bigint").alias("n_bytes"))
    return mixing.mix_sources(sized)


def pseudonymous_documents(spark: SparkSession, tables_dir: str, key: str = "corpus") -> DataFrame:
    """All documents with personal numbers, dates and addresses replaced by pseudonyms under ``key``."""
    return pseudonyms.pseudonymised_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"), key)


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token counts of every document; the file defaults to a 32k vocabulary in ``$TOKENIZER_DIR``."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.token_counts(read_table(spark, tables_dir, "documents"), path, limit=4096)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, tables_dir, "pages")
    return pages.select("page_id", "url", main_text.main_text("html").alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("bigint"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line or whole text of the documents that states a licence."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents"))


def item_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for the text of every benchmark item."""
    found = ranked_search.best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.withColumnRenamed("query", "item_id")


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding.

    One label in seven is moved to the next, as labels are rarely clean: close vectors then differ in label.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, tables_dir, "embeddings").select(
        "vec_id", label.alias("label"), hard_negatives.whole_numbers("embedding").alias("vector"))
    return hard_negatives.hard_negatives(rows, F.col("vec_id") % 100 == 0, id_column="vec_id")


def document_byte_tokens(spark: SparkSession, tables_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Digests of every document's byte-level BPE tokens and of the text decoded from them, to compare two
    tokenised copies of a corpus; the file defaults to a 50k vocabulary in ``$TOKENIZER_DIR``."""
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ids = read_table(spark, tables_dir, "documents").select("doc_id", byte_bpe.encode_text("text", path).alias("ids"))
    return ids.withColumn("decoded", byte_bpe.decode_ids("ids", path)).select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
