"""Near-duplicate documents by circulant MinHash, confirmed on whole shingle sets.

Every distinct run of ``SHINGLE`` words of a text is hashed to a position (the first
permutation). One more permutation, applied to the positions after a circular shift by ``k``,
gives signature coordinate ``k``: two permutations serve all coordinates. ``ROWS`` coordinates
make a band; with the default 32 bands of 5, two texts of similarity 0.8 share a band with
probability 0.999997.

Texts with equal shingle sets form one class at once, so thousands of copies cost as much as
one text afterwards. The members of a bucket are first compared with one of them, its hub, which
connects most groups of near copies. What is left are buckets with several components, often
families of texts that are similar but not enough for a link. Their pairs are found by the places
of common shingles (:func:`overlap_pairs`), which leaves out only pairs that cannot reach the
threshold. A pair is a link only if the Jaccard similarity of the full sets reaches it, so every
pair that shares a band is compared, connected already or too different.

Words are runs without ASCII white space, A-Z in lower case. A text of fewer words than a
shingle has one shingle of all its words; one without words, or null, has none and is linked
with nothing. Rows that share an id count as one document; a row without an id is never linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrec.llm.components import connected_components
from linkrec.llm.rows import filter_rows, text_key
from linkrec.llm.words import NOT_SPACE, find_words, mix, pieces, shingles
from linkrec.operators.skew import frequent_values, split_hot_join
from linkrec.session import checkpoint_root

SHINGLE = 5
THRESHOLD_PERCENT = 80
BANDS = 32
ROWS = 5
#: Up to so many pairs of ids, about 30 MB, go to every task instead of all texts through a shuffle.
BROADCAST_PAIRS = 1_000_000

_STEP = np.uint32(0x9E3779B1)
_M1, _M2 = np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35)


def signatures(hashes: np.ndarray, starts: np.ndarray, coordinates: int) -> np.ndarray:
    """Coordinates (one per row) of the sets that begin at ``starts`` in ``hashes``."""
    place = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.empty((coordinates, len(starts)), np.uint32)
    shifted, spare = np.empty_like(place), np.empty_like(place)
    for k in range(coordinates):
        np.add(place, np.uint32((int(_STEP) * k) & 0xFFFFFFFF), out=shifted)
        for shift, factor in ((16, _M1), (13, _M2)):
            np.right_shift(shifted, np.uint32(shift), out=spare)
            np.bitwise_xor(shifted, spare, out=shifted)
            np.multiply(shifted, factor, out=shifted)
        np.minimum.reduceat(shifted, starts, out=out[k])
    return out


def shingle_classes(docs: DataFrame, id_column: str, text_column: str, size: int, bands: int, rows: int) -> DataFrame:
    """``doc_id, text_key, n_shingles, set_key, bands`` per row; ``set_key``, a hash of 128 bits, is equal
    for equal sets."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in pieces(batch.column(2), 1 << 19):
                hashes, first = shingles(find_words(batch.column(2).slice(i, j - i), NOT_SPACE), size)
                n = np.zeros(j - i, np.int64)
                key = np.zeros((j - i, 2), np.uint64)
                for d in range(j - i):
                    own = np.sort(hashes[first[d]:first[d + 1]])
                    if len(own):
                        own = own[np.concatenate([[True], own[1:] != own[:-1]])]
                        n[d], key[d] = len(own), [mix(own).sum(dtype=np.uint64), mix(~own).sum(dtype=np.uint64)]
                full = np.flatnonzero(n)
                keys = np.zeros((len(full), bands), np.uint64)
                if len(full):
                    coordinates = signatures(hashes, first[:-1][full], bands * rows).astype(np.uint64)
                    for b in range(bands):
                        h = np.full(len(full), b + 1, np.uint64)
                        for r in range(rows):
                            h = mix(h ^ coordinates[b * rows + r])
                        keys[:, b] = h
                ends = np.concatenate([[0], np.cumsum((n > 0) * bands)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), batch.column(1).slice(i, j - i), pa.array(n),
                     pa.array([k.tobytes() for k in key], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64)))],
                    ["doc_id", "text_key", "n_shingles", "set_key", "bands"])

    texts = docs.select(F.col(id_column).alias("doc_id"), text_key(text_column).alias("text_key"),
                        F.col(text_column).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        sign, f"doc_id {kind}, text_key bigint, n_shingles bigint, set_key binary, bands array<bigint>")


def confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The rows of ``pairs`` whose documents ``a`` and ``b`` have full shingle sets that are similar enough.

    A text ``b`` of very many pairs is compared in several portions.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, there = None, None
        for batch in batches:
            alike = np.zeros(len(batch), bool)
            for i, (x, y) in enumerate(zip(batch.column("text_a"), batch.column("text_b"))):
                if last is None or not last.equals(y):
                    last, there = y, np.unique(shingles(find_words(pa.array([y.as_py()]), NOT_SPACE), size)[0])
                here = np.unique(shingles(find_words(pa.array([x.as_py()]), NOT_SPACE), size)[0])
                shared = len(np.intersect1d(here, there, assume_unique=True))
                alike[i] = 100 * shared >= percent * (len(here) + len(there) - shared)
            yield batch.select(names).filter(pa.array(alike))

    names, schema = pairs.columns, pairs.schema
    common = frequent_values(pairs, "b")
    ends = pairs.select("b").distinct()
    if pairs.count() <= BROADCAST_PAIRS:  # then only the texts of these pairs are shuffled
        pairs, ends = F.broadcast(pairs), F.broadcast(ends)
    left = texts.select("a", F.col("text").alias("text_a")).join(pairs, "a")
    right = texts.select(F.col("a").alias("b"), F.col("text").alias("text_b")).join(ends, "b", "left_semi")
    return split_hot_join(left, right, "b", "inner", common).select(*names, "text_a", "text_b").mapInArrow(compare, schema)


def common_shingles(classes: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """``a, key, shingle, place, common``: shingles of each text that others of ``classes`` have, too.

    ``place`` numbers them from 1, from rare to common, and ``common`` is how many there are.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in pieces(batch.column(2), 1 << 19):
                hashes, first = shingles(find_words(batch.column(2).slice(i, j - i), NOT_SPACE), size)
                own = [np.unique(hashes[first[d]:first[d + 1]]) for d in range(j - i)]
                owner = pa.array(np.repeat(np.arange(i, j), [len(x) for x in own]))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(owner), batch.column(1).take(owner),
                                                  pa.array(np.concatenate(own).view(np.int64))], ["a", "key", "shingle"])

    wanted = classes.select("a", "key")
    if classes.count() <= BROADCAST_PAIRS:
        wanted = F.broadcast(wanted)
    rows = texts.join(wanted, ["a", "key"], "left_semi").dropDuplicates(["a", "key"])
    kind = rows.schema["a"].dataType.simpleString()
    found = rows.mapInArrow(cut, f"a {kind}, key bigint, shingle bigint").checkpoint()
    counts = found.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    own = Window.partitionBy("a", "key")
    return found.join(counts, "shingle").select(
        "a", "key", "shingle", F.row_number().over(own.orderBy("texts", "shingle")).alias("place"),
        F.count(F.lit(1)).over(own).alias("common"))


def hub_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Every member paired with its bucket's hub, the one with the smallest share of shingles of its own.

    In a group of edited copies that is the least edited one: who is alike enough to any copy that was
    edited on its own is alike enough to it.
    """
    hubs = members.groupBy("bucket").agg(F.min(F.struct((-F.col("common") / F.col("n")).alias("turn"), "a", "n")).alias("hub"))
    near = members.join(hubs, "bucket").where((F.col("a") != F.col("hub.a")) & (
        100 * F.least("n", "hub.n") >= percent * F.greatest("n", "hub.n")))
    return near.select("a", F.col("hub.a").alias("b")).distinct()


def overlap_pairs(ranked: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """``a, b``: texts of different components that may reach the threshold; no pair that does is left out.

    ``ranked`` comes from :func:`common_shingles`; ``classes`` has ``a, key, n, c`` (id and hash of a
    text, set size, component). Every set is ordered from shingles of its own to common ones. Sets of ``n``
    and ``m`` shingles that are similar enough share at least ``percent * (n + m) / (100 + percent)``, so
    their first common shingle stands early in both, and enough must follow the last early one. Words of
    its own fill the first places of a copy that differs too much, which keeps families of merely
    similar texts from being compared pair by pair.

    Per shingle, only members outside its largest component look for partners: two members of that
    component never meet.
    """
    at = F.col("n") - F.col("common") + F.col("place") - 1
    early = ranked.join(classes, ["a", "key"]).withColumn("at", at).where(
        100 * (F.col("n") - F.col("at")) >= percent * F.col("n")).select("shingle", "a", "key", "n", "c", "at").checkpoint()
    sizes = early.groupBy("shingle", "c").agg(F.count(F.lit(1)).alias("texts"))
    main = sizes.groupBy("shingle").agg(F.max(F.struct("texts", "c"))["c"].alias("main"), F.count(F.lit(1)).alias("several"))
    mixed = early.join(main.where("several > 1"), "shingle")
    seekers = mixed.where("c <> main").select(
        "shingle", *(F.col(x).alias(f"{x}_") for x in ("a", "key", "n", "c", "at")))
    enough = lambda shared: (100 + percent) * shared >= percent * (F.col("n") + F.col("n_"))
    met = mixed.join(seekers, "shingle").where(
        (F.col("c") != F.col("c_")) & ((F.col("c") == F.col("main")) | (F.col("a") > F.col("a_")))
        & (100 * F.least("n", "n_") >= percent * F.greatest("n", "n_"))
        & enough(F.least(F.col("n") - F.col("at"), F.col("n_") - F.col("at_"))))
    one, other = (F.struct(*(F.col(x + end).alias(x) for x in ("a", "key", "n", "at"))) for end in ("", "_"))
    sides = met.select(F.greatest(one, other).alias("x"), F.least(one, other).alias("y"))
    pairs = sides.groupBy("x.a", "x.key", "x.n", F.col("y.a").alias("b"), F.col("y.key").alias("key_"), F.col("y.n").alias("n_")).agg(
        F.count(F.lit(1)).alias("early"), F.max("x.at").alias("at"), F.max("y.at").alias("at_"))
    rest = F.least(F.col("n") - F.col("at"), F.col("n_") - F.col("at_")) - 1
    return pairs.where(enough(F.col("early") + rest)).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = SHINGLE,
                    percent: int = THRESHOLD_PERCENT, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_shingles, component_id, kept, text_key``.

    ``component_id`` is the smallest id that links lead to, the document's own included;
    ``kept`` is true where it is the document's own id.
    """
    checkpoint_root(docs.sparkSession)
    signed = shingle_classes(docs, id_column, text_column, size, bands, rows).checkpoint()
    sets = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    heads = sets.groupBy("set_key").agg(
        F.min(F.struct("doc_id", F.col("text_key").alias("key"), F.col("n_shingles").alias("n"), "bands")).alias("h"))
    labelled = signed.drop("bands").join(heads.select("set_key", F.col("h.doc_id").alias("c")), "set_key", "left")
    members = heads.select(F.col("h.doc_id").alias("a"), "h.key", "h.n", F.explode("h.bands").alias("bucket"))
    several = members.groupBy("bucket").agg(F.min("a").alias("lo"), F.max("a").alias("hi")).where("lo <> hi")
    members = members.join(several.select("bucket"), "bucket").checkpoint()
    texts = docs.select(F.col(id_column).alias("a"), text_key(text_column).alias("key"), F.col(text_column).alias("text"))

    # An id that is repeated with different texts holds their classes together.
    repeated = labelled.where("c IS NOT NULL").groupBy("doc_id").agg(
        F.min("c").alias("b"), F.max("c").alias("hi")).where("b <> hi").select("doc_id", "b")
    links = labelled.join(repeated, "doc_id").where("c <> b").select(F.col("c").alias("a"), "b").checkpoint()
    classes = members.select("a", "key", "n").distinct().checkpoint()
    ranked = common_shingles(classes, texts, size).checkpoint()
    shares = ranked.where("place = 1").select("a", "key", "common")
    pairs = hub_pairs(members.join(shares, ["a", "key"]), percent).checkpoint()
    links = links.unionByName(confirmed(pairs, texts, size, percent)).checkpoint()
    pairs = overlap_pairs(ranked, _with_component(classes, "a", connected_components(links)), percent).checkpoint()
    components = connected_components(links.unionByName(confirmed(pairs, texts, size, percent)).checkpoint())
    component = F.coalesce("c", "doc_id")
    return _with_component(labelled, "c", components).select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        (F.col("doc_id").isNull() | (component == F.col("doc_id"))).alias("kept"), "text_key")


def _with_component(rows: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """``rows`` with ``c`` set to the component of the document in ``column``."""
    return rows.join(components.toDF(column, "into"), column, "left").withColumn("c", F.coalesce("into", column)).drop("into")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         **settings) -> DataFrame:
    """The rows of ``docs`` that stay, one document of each component, with all their columns."""
    found = near_duplicates(docs, id_column, text_column, **settings)
    return filter_rows(docs, found.where("NOT kept").select("doc_id", "text_key"), False, id_column, text_column)
