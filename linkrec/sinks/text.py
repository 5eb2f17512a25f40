"""Text and JSON-lines writers for job outputs. No header is written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _write_lines(df: DataFrame, line: Column, path: str, mode: str, compression: str | None) -> None:
    w = df.select(line.alias("value")).write.mode(mode)
    if compression:
        w = w.option("compression", compression)
    w.text(path)


def write_edge_list(df: DataFrame, path: str, mode: str = "errorifexists", compression: str | None = None) -> None:
    """``src<TAB>dst`` lines."""
    _write_lines(df, F.concat_ws("\t", "src", "dst"), path, mode, compression)


def write_article_topics(df: DataFrame, path: str, mode: str = "errorifexists", compression: str | None = None) -> None:
    """``page_id<TAB>category`` lines."""
    _write_lines(df, F.concat_ws("\t", "page_id", "category"), path, mode, compression)


def write_language_mapping(df: DataFrame, path: str, mode: str = "errorifexists", compression: str | None = None) -> None:
    """``left_id right_id`` lines, separated by one space."""
    _write_lines(df, F.concat_ws(" ", "left_id", "right_id"), path, mode, compression)


def write_histories(df: DataFrame, path: str, mode: str = "errorifexists", compression: str | None = None) -> None:
    """JSON lines with keys ``userId`` and ``pageIds``."""
    w = df.select(F.col("user_id").alias("userId"), F.col("page_ids").alias("pageIds")).write.mode(mode)
    if compression:
        w = w.option("compression", compression)
    w.json(path)


def _tsv_text(c: Column) -> Column:
    # Tabs and line breaks would split fields and lines, so they become spaces.
    return F.coalesce(F.regexp_replace(c, "[\t\n\r]", " "), F.lit("None"))


def _tsv_value(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("None"))


def revisions_tsv_lines(df: DataFrame) -> Column:
    """The TSV line of a revision row: eight tab-separated fields, null written as ``None``."""
    minor = F.when(F.col("minor"), "True").when(~F.col("minor"), "False").otherwise("None")
    ts = F.col("ts") if dict(df.dtypes)["ts"] in ("bigint", "int") else F.unix_seconds("ts")
    return F.concat_ws(
        "\t",
        _tsv_value(F.col("user_id")), _tsv_text(F.col("user_name")), _tsv_value(F.col("page_id")),
        _tsv_text(F.col("page_title")), minor, _tsv_text(F.col("comment")),
        _tsv_value(F.col("bytes")), _tsv_value(ts),
    )


def write_revisions_tsv(df: DataFrame, path: str, mode: str = "errorifexists", compression: str | None = None) -> None:
    """Headerless TSV of user_id, user_name, page_id, page_title, minor, comment, bytes, epoch seconds."""
    _write_lines(df, revisions_tsv_lines(df), path, mode, compression)


def write_flat_sitelinks(df: DataFrame, path: str, mode: str = "errorifexists", compression: str | None = None) -> None:
    """One ``{site: title}`` JSON object per line; null titles are written as null."""
    _write_lines(df, F.to_json("sitelinks"), path, mode, compression)


def write_factors(df: DataFrame, path: str, mode: str = "errorifexists", compression: str | None = None) -> None:
    """ALS user or item factors as ``id f1 f2 ...`` lines."""
    feats = F.array_join(F.transform("features", lambda x: x.cast("string")), " ")
    _write_lines(df, F.concat_ws(" ", F.col("id").cast("string"), feats), path, mode, compression)


def write_samples(df: DataFrame, path: str, mode: str = "errorifexists", compression: str | None = None) -> None:
    """Neighbourhood samples as ``id<TAB>s1 s2 ... s50`` lines."""
    samples = F.array_join(F.transform("samples", lambda x: x.cast("string")), " ")
    _write_lines(df, F.concat_ws("\t", F.col("id").cast("string"), samples), path, mode, compression)


def write_walks(df: DataFrame, path: str, mode: str = "errorifexists", compression: str | None = None) -> None:
    """Random walks as lines of ids, separated by spaces."""
    _write_lines(df, F.array_join(F.transform("path", lambda x: x.cast("string")), " "), path, mode, compression)
