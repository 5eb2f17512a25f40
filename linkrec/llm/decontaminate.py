"""Find documents that hold passages of benchmark items, by winnowed fingerprints.

A window is ``WINDOW`` consecutive words of an item; an item of fewer words is one window.
Winnowing gives every window one fingerprint: the smallest hash among its runs of ``GRAM``
words. Equal windows have equal fingerprints, so a join on fingerprints meets every shared
span of at least ``WINDOW`` words. Each match is then extended to its whole window and compared
word by word, and overlapping windows add up to the full shared span.

Documents are read once. A bit table built from the fingerprints of the items goes to the tasks, so that only
windows which may match leave the scan. It has 64 bits for every item window, within fixed limits, and
the join decides. The item windows are broadcast when
their measured size is within ``BROADCAST_BYTES`` and joined through a shuffle otherwise.

Words are runs of ASCII letters, digits and all characters beyond ASCII, with A-Z in lower
case. Null and empty texts have no words; rows that repeat an id and its text give one result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrec.llm.rows import filter_rows, text_key
from linkrec.llm.words import ALPHANUMERIC, Words, find_words, pieces, shingles
from linkrec.session import checkpoint_root

WINDOW = 13
GRAM = 8
#: The bit table's size; a task needs one byte for each bit.
LEAST_BITS, MOST_BITS = 1 << 22, 1 << 27
BROADCAST_BYTES = 32 << 20
#: A document is contaminated when one word in so many is part of a shared span.
CONTAMINATED_SHARE = 20

_SPANS = "array<struct<size:int,at:int,fingerprint:bigint,span:string>>"


def fingerprints(words: Words, size: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Position and fingerprint of every window of ``size`` words that lies in one text."""
    gram = min(gram, size)
    grams = np.zeros(0, np.uint64)
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), grams
    whole = Words(words.data, words.starts, words.ends, words.hashes, np.array([0, len(words.hashes)]))
    grams, _ = shingles(whole, gram)
    lowest = grams[:n].copy()
    for j in range(1, size - gram + 1):
        np.minimum(lowest, grams[j:j + n], out=lowest)
    owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    at = np.flatnonzero(owner[:n] == owner[size - 1:])
    return at, lowest[at]


def item_windows(items: DataFrame, item_column: str = "item_id", text_column: str = "text",
                 window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """``size, fingerprint, span, items``: the distinct windows with the ids of their items."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in pieces(batch.column(1)):
                words = find_words(batch.column(1).slice(i, j - i), ALPHANUMERIC)
                counts = np.diff(words.first)
                sizes = [window, *np.unique(counts[(counts > 0) & (counts < window)])]
                for size in map(int, sizes):
                    at, prints = fingerprints(words, size, gram)
                    owner = np.searchsorted(words.first, at, side="right") - 1
                    mine = counts[owner] >= window if size == window else counts[owner] == size
                    at, prints, owner = at[mine], prints[mine], owner[mine]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(at), size, np.int32)), pa.array(prints.view(np.int64)),
                        pa.array([words.joined(k, k + size) for k in at], pa.string()),
                        batch.column(0).slice(i, j - i).take(pa.array(owner))], ["size", "fingerprint", "span", "item"])

    ids = F.col(item_column).cast("string")
    cuts = items.select(ids, text_column).mapInArrow(cut, "size int, fingerprint bigint, span string, item string")
    return cuts.groupBy("size", "fingerprint", "span").agg(F.collect_set("item").alias("items"))


def shared_spans(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 item_column: str = "item_id", item_text: str = "text", window: int = WINDOW,
                 gram: int = GRAM) -> DataFrame:
    """Per document: ``doc_id, text_key, n_words, n_hit, items``.

    ``n_hit`` counts its words inside an occurrence of a window, ``items`` lists (sorted) the
    ids of the items that have such a window.
    """
    checkpoint_root(items.sparkSession)
    windows = item_windows(items, item_column, item_text, window, gram).checkpoint()
    size_of = F.sum(F.octet_length("span") + 16 * F.size("items") + 64)
    known = windows.agg(F.collect_set("size"), size_of, F.count(F.lit(1))).first()
    n_bits = min(MOST_BITS, max(LEAST_BITS, 1 << (64 * known[2]).bit_length()))
    sizes = sorted(known[0])
    slots = windows.select(F.pmod("fingerprint", F.lit(n_bits)).cast("int").alias("slot")).distinct()
    table = np.zeros(n_bits, bool)
    table[slots.toPandas()["slot"].to_numpy(dtype=np.int64)] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(table))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.unpackbits(shared.value).astype(bool)
        kind = pa.struct([("size", pa.int32()), ("at", pa.int32()), ("fingerprint", pa.int64()), ("span", pa.string())])
        for batch in batches:
            for i, j in pieces(batch.column(2)):
                words = find_words(batch.column(2).slice(i, j - i), ALPHANUMERIC)
                found = []
                for size in sizes:
                    at, prints = fingerprints(words, size, gram)
                    may = table[(prints.view(np.int64) % n_bits)]
                    found += [(k, size, p) for k, p in zip(at[may].tolist(), prints[may].view(np.int64).tolist())]
                found.sort()
                owner = np.searchsorted(words.first, [k for k, _, _ in found], side="right") - 1
                ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=j - i))]).astype(np.int32)
                rows = pa.array([{"size": size, "at": k - int(words.first[o]), "fingerprint": p,
                                  "span": words.joined(k, k + size)} for (k, size, p), o in zip(found, owner)], kind)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), batch.column(1).slice(i, j - i),
                     pa.array(np.diff(words.first)), pa.ListArray.from_arrays(pa.array(ends), rows)],
                    ["doc_id", "text_key", "n_words", "spans"])

    rows = docs.select(F.col(id_column).alias("doc_id"), text_key(text_column).alias("text_key"),
                       F.col(text_column).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    scanned = rows.mapInArrow(match, f"doc_id {kind}, text_key bigint, n_words bigint, spans {_SPANS}")
    spans = scanned.select("doc_id", "text_key", "n_words", F.explode_outer("spans").alias("s")).select(
        "doc_id", "text_key", "n_words", "s.at", F.coalesce("s.size", F.lit(0)).alias("size"),
        F.coalesce("s.fingerprint", "text_key").alias("fingerprint"), F.coalesce("s.span", F.lit("")).alias("span"))
    if (known[1] or 0) <= BROADCAST_BYTES:
        windows = F.broadcast(windows)
    met = spans.join(windows, ["size", "fingerprint", "span"], "left")
    place = F.when(F.col("items").isNotNull(), F.struct("at", (F.col("at") + F.col("size")).alias("end")))
    per_doc = met.groupBy("doc_id", "text_key", "n_words").agg(
        F.sort_array(F.collect_set(place)).alias("places"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    covered = F.aggregate(
        "places", F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda a, p: F.struct((a["n"] + F.greatest(F.lit(0), p["end"] - F.greatest(a["upto"], p["at"]))).alias("n"),
                              F.greatest(a["upto"], p["end"]).alias("upto")), lambda a: a["n"].cast("bigint"))
    return per_doc.select("doc_id", "text_key", "n_words", covered.alias("n_hit"), "items")


def find_contamination(docs: DataFrame, items: DataFrame, **columns) -> DataFrame:
    """``shared_spans`` with ``n_items``, ``items_sha256`` (of the item ids, joined by commas) and
    ``contaminated``: at least one word in ``CONTAMINATED_SHARE`` is shared."""
    hit = F.col("n_hit")
    return shared_spans(docs, items, **columns).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        ((hit > 0) & (CONTAMINATED_SHARE * hit >= F.col("n_words"))).alias("contaminated"), "items", "text_key")


def drop_contaminated(docs: DataFrame, items: DataFrame, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with all their columns."""
    found = find_contamination(docs, items, id_column=id_column, text_column=text_column)
    bad = found.where("contaminated").select("doc_id", "text_key")
    return filter_rows(docs, bad, False, id_column, text_column)
