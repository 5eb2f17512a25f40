"""Lossless reader for MySQL ``INSERT`` dumps of the wiki page, link, redirect and category tables.

A dump line looks like ``INSERT INTO `page` VALUES (1,0,'A),(b',0),(2,0,'O\\'Neil',0);``.
Quoted text may hold ``),(``, commas, escaped quotes and backslashes, so tuples and fields
are cut with possessive regular expressions (no backtracking, so a line of tens of
thousands of tuples does not exhaust the regex stack), and escapes are decoded left to
right. Everything runs as native Spark expressions: no Python touches a row.

Gzip files cannot be split, so one file is read by one task; pass ``partitions`` to spread
the parsing of its lines over the cluster.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# One VALUES tuple: parentheses around unquoted text and quoted strings with escapes.
TUPLE_PATTERN = r"(?s)\(((?:[^'()]++|'(?:[^'\\]++|\\.)*+')*+)\)"
# One field of a tuple: a quoted string with escapes, or an unquoted token.
FIELD_PATTERN = r"(?s)('(?:[^'\\]++|\\.)*+'|[^,'\s]++)"

# MySQL escape sequences other than \\ and their characters; any other escaped
# character stands for itself.
ESCAPES = [("\\n", "\n"), ("\\r", "\r"), ("\\t", "\t"), ("\\0", "\u0000"), ("\\Z", "\u001a"), ("\\b", "\b")]

PAGE_FIELDS = {"page_id": 0, "ns": 1, "title": 2, "is_redirect": 4}
PAGELINK_FIELDS = {"src": 0, "ns": 1, "title": 2, "src_ns": 3}
REDIRECT_FIELDS = {"page_id": 0, "ns": 1, "title": 2}
CATEGORYLINK_FIELDS = {"page_id": 0, "category": 1}


def _unescape_part(part: Column) -> Column:
    for seq, char in ESCAPES:
        part = F.replace(part, F.lit(seq), F.lit(char))
    return F.regexp_replace(part, r"(?s)\\(.)", "$1")


def decode_sql_string(quoted: Column) -> Column:
    """Decode a single-quoted MySQL string literal, quotes included, to its text."""
    inner = F.regexp_extract(quoted, r"(?s)^'(.*)'$", 1)
    # Splitting on escaped backslashes first means every backslash left in a part
    # starts an escape, which decodes the text left to right.
    parts = F.split(inner, r"\\\\", -1)
    return F.array_join(F.transform(parts, _unescape_part), "\\")


def _field_value(token: Column) -> Column:
    return (
        F.when(token.startswith("'"), decode_sql_string(token))
        .when(F.upper(token) == "NULL", F.lit(None).cast("string"))
        .when(token.startswith("_"), F.raise_error(F.concat(F.lit("unknown field prefix "), token)).cast("string"))
        .otherwise(token)
    )


def read_sql_dump(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """One row per ``VALUES`` tuple of the dump: ``fields array<string>``.

    Only lines starting with ``INSERT`` count. Quoted fields are decoded, ``NULL`` is null,
    and a quoted ``'NULL'`` stays text. A line whose tuples do not cover all that follows
    ``VALUES``, such as a cut-off one, fails the job, as does a field with a prefix
    (``_binary 'A'``).
    """
    inserts = spark.read.text(path).where(F.col("value").startswith("INSERT"))
    if partitions:
        inserts = inserts.repartition(partitions)
    body = F.expr("if(instr(value, ' VALUES ') > 0, substr(value, instr(value, ' VALUES ') + 8), '')")
    cut = inserts.select(body.alias("body"), F.regexp_extract_all(body, F.lit(TUPLE_PATTERN), 1).alias("tuples"))
    tuples = cut.select(F.explode(_covered(
        "body", "tuples", TUPLE_PATTERN, 3, r"^[,;\s]*$", "INSERT line with an incomplete or missing tuple: ")).alias("t"))
    fields = tuples.select("t", F.regexp_extract_all("t", F.lit(FIELD_PATTERN), 1).alias("tokens"))
    whole = _covered("t", "tokens", FIELD_PATTERN, 1, r"^\s*(?:,\s*)*$", "tuple with an unknown field: ")
    return fields.select(F.transform(whole, _field_value).alias("fields"))


def _covered(text: str, parts: str, pattern: str, between: int, rest: str, message: str) -> Column:
    """``parts`` if they make up all of ``text`` with one comma between two, else an error.

    ``between`` is the number of characters that a part adds to its own. Lengths settle the usual
    case; only a text with further characters is matched a second time.
    """
    length = F.aggregate(parts, F.lit(0), lambda n, p: n + F.length(p) + between) - 1
    left = F.regexp_replace(F.col(text), pattern, "")
    commas = F.length(F.regexp_replace(left, "[^,]", ""))
    usual = length == F.length(text) - F.col(text).endswith(");").cast("int")
    whole = (F.size(parts) > 0) & (usual | (left.rlike(rest) & (commas == F.size(parts) - 1)))
    shown = F.concat(F.lit(message), F.substring(F.col(text), -200, 200))
    return F.when(whole, F.col(parts)).otherwise(F.raise_error(shown).cast("array<string>"))


def _typed(dump: DataFrame, table: str, spec: Mapping[str, tuple[int, str]]) -> DataFrame:
    """Pick fields by position and type them; a short or non-numeric tuple fails the job."""
    need = max(i for i, _ in spec.values()) + 1
    fields = F.col("fields")
    shown = F.array_join(fields, ",", "NULL")
    cols = []
    first = True
    for name, (i, typ) in spec.items():
        raw = F.get(fields, i)
        if typ == "string":
            value = raw
        else:
            value = raw.try_cast(typ)
            value = F.when(
                raw.isNotNull() & value.isNull(),
                F.raise_error(F.concat(F.lit(f"malformed {table} dump tuple, field {i} is not a number: ("), shown, F.lit(")"))),
            ).otherwise(value)
        if first:
            value = F.when(
                F.size(fields) < need,
                F.raise_error(F.concat(F.lit(f"malformed {table} dump tuple, fewer than {need} fields: ("), shown, F.lit(")"))),
            ).otherwise(value)
            first = False
        cols.append(value.alias(name))
    return dump.select(*cols)


def _positions(defaults: Mapping[str, int], fields: Mapping[str, int] | None) -> dict[str, int]:
    pos = dict(defaults)
    if fields:
        unknown = set(fields) - set(defaults)
        if unknown:
            raise ValueError(f"unknown field names {sorted(unknown)}; expected some of {sorted(defaults)}")
        pos.update(fields)
    return pos


def read_pages(spark: SparkSession, path: str, fields: Mapping[str, int] | None = None,
               partitions: int | None = None) -> DataFrame:
    """``page_id, ns, title, is_redirect`` from a ``page`` dump; positions may be overridden."""
    p = _positions(PAGE_FIELDS, fields)
    typed = _typed(read_sql_dump(spark, path, partitions), "page", {
        "page_id": (p["page_id"], "bigint"), "ns": (p["ns"], "int"),
        "title": (p["title"], "string"), "is_redirect": (p["is_redirect"], "bigint"),
    })
    return typed.withColumn("is_redirect", F.col("is_redirect") > 0)


def read_pagelinks(spark: SparkSession, path: str, fields: Mapping[str, int] | None = None,
                   partitions: int | None = None) -> DataFrame:
    """``src, ns, title, src_ns`` from a ``pagelinks`` dump."""
    p = _positions(PAGELINK_FIELDS, fields)
    return _typed(read_sql_dump(spark, path, partitions), "pagelinks", {
        "src": (p["src"], "bigint"), "ns": (p["ns"], "int"),
        "title": (p["title"], "string"), "src_ns": (p["src_ns"], "int"),
    })


def read_redirects(spark: SparkSession, path: str, fields: Mapping[str, int] | None = None,
                   partitions: int | None = None) -> DataFrame:
    """``page_id, ns, title`` from a ``redirect`` dump; ``ns`` and ``title`` are the target's."""
    p = _positions(REDIRECT_FIELDS, fields)
    return _typed(read_sql_dump(spark, path, partitions), "redirect", {
        "page_id": (p["page_id"], "bigint"), "ns": (p["ns"], "int"), "title": (p["title"], "string"),
    })


def read_categorylinks(spark: SparkSession, path: str, fields: Mapping[str, int] | None = None,
                       partitions: int | None = None) -> DataFrame:
    """``page_id, category`` from a ``categorylinks`` dump."""
    p = _positions(CATEGORYLINK_FIELDS, fields)
    return _typed(read_sql_dump(spark, path, partitions), "categorylinks", {
        "page_id": (p["page_id"], "bigint"), "category": (p["category"], "string"),
    })
