"""Hard negatives for contrastive training: vectors of other labels that score close to a positive.

Scores are inner products of vectors of whole numbers. An anchor's positives are its best-scoring vectors
of the same label. For each positive, the hard negatives are the best-scoring vectors of other labels whose
score lies in a window below the positive's, given in percent of it.

All vectors are written once as Parquet blocks of about ``BLOCK`` rows along a Hilbert curve through the
dimensions that vary most, so that a block holds vectors that lie close together. Each block carries a zone
map, the lowest and highest value of every dimension. From it, interval arithmetic gives the lowest and
highest score that an anchor can have with any row of the block. Only the zone maps of all blocks are read to
choose the blocks that some anchor's window may reach; in a chosen block, only such anchors are scored.

Anchors go to the tasks in portions of ``PORTION`` rows, and every portion meets all blocks that it needs: once
for positives, starting from the positives in the anchor's own block, once for negatives. A task keeps
the best of each window, and the few rows it returns are merged.

Rows with a null label, a null vector or a null or non-finite component take no part, nor do rows with
a component beyond ``LARGEST`` or more than 8192 components, so that scores are exact. A shorter vector counts as
filled up with zeros. Rows that repeat an id are rows of their own, but never an anchor's positive
or negative if they carry its id; of anchors that share an id, one stays. A null id takes no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrec.session import scratch_path

BLOCK = 1024
PORTION = 1 << 14
LARGEST = 1 << 20
#: Up to so many numbers of chosen blocks, 8 MB, go to every task.
BROADCAST_BLOCKS = 1_000_000
CURVE_DIMENSIONS = 16
CURVE_BITS = 4
#: Rows that a task collects before it keeps only the best of each window.
COLLECTED = 1 << 20

_NONE = np.iinfo(np.int64).min
_BLOCKS = ("block bigint, low array<bigint>, high array<bigint>, ids array<bigint>, labels array<bigint>, "
           "anchors array<boolean>, vectors array<bigint>")


def hilbert_keys(cells: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Places on a Hilbert curve of grid cells, one row of coordinates below ``2**bits`` each.

    Coordinates are turned and mirrored level by level so that the curve enters and leaves every cell next
    to its neighbours (Skilling, 2004); their bits are then interleaved, the highest first.
    """
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    level = 1 << (bits - 1)
    while level > 1:
        below = level - 1
        for i in range(n):
            high = (x[i] & level) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & below)
            x[0] = np.where(high, x[0] ^ below, x[0] ^ swap)
            x[i] ^= swap
        level >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    level = 1 << (bits - 1)
    while level > 1:
        flip ^= np.where((x[n - 1] & level) > 0, level - 1, 0)
        level >>= 1
    x ^= flip
    key = np.zeros(x.shape[1], np.uint64)
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << np.uint64(1)) | ((x[i] >> b) & 1).astype(np.uint64)
    return (key ^ np.uint64(1 << 63)).view(np.int64)  # signed numbers in the same order


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of one matrix, filled up with zeros."""
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width))
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def write_blocks(rows: DataFrame, path: str, size: int = BLOCK) -> int:
    """Write ``id, label, vector, is_anchor`` rows as blocks along the curve; returns the vectors' width."""
    parts = rows.select(F.posexplode("vector").alias("dim", "x")).groupBy("dim").agg(
        F.stddev_pop("x").alias("spread"), F.avg("x").alias("middle"))
    spread = sorted(parts.collect(), key=lambda r: (-r.spread, r.dim))  # one row per dimension, 8192 at most
    width = max((r.dim for r in spread), default=-1) + 1
    dims = np.array([r.dim for r in spread[:CURVE_DIMENSIONS]], np.int64)
    start = np.array([r.middle - 2 * r.spread for r in spread[:CURVE_DIMENSIONS]])
    step = np.array([max(4 * r.spread, 1e-9) / (1 << CURVE_BITS) for r in spread[:CURVE_DIMENSIONS]])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("vector"), width)[:, dims]
            cells = np.clip((x - start) // step, 0, (1 << CURVE_BITS) - 1)
            keys = hilbert_keys(cells) if len(dims) else np.zeros(len(batch), np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys)], [*batch.schema.names, "place"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for i in range(0, len(batch), size):
                b = batch.slice(i, size)
                x = _matrix(b.column("vector"), width).astype(np.int64)
                columns = [x.min(0), x.max(0), b.column("id"), b.column("label"), b.column("is_anchor"), x.ravel()]
                arrays = [c if isinstance(c, pa.Array) else pa.array(c) for c in columns]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number])] + [pa.ListArray.from_arrays(pa.array([0, len(a)], pa.int32()), a) for a in arrays],
                    ["block", "low", "high", "ids", "labels", "anchors", "vectors"])
                number += 1

    kinds = "id bigint, label bigint, vector array<bigint>, is_anchor boolean"
    placed = rows.mapInArrow(place, f"{kinds}, place bigint")
    placed.repartitionByRange("place").sortWithinPartitions("place", "id").drop("place").mapInArrow(pack, _BLOCKS).write.parquet(path)
    return width


class Anchors:
    """A portion of anchors, each with some windows of scores, lowest and highest included."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray):
        self.ids, self.labels, self.vectors, self.low, self.high = ids, labels, vectors, low, high
        self.up, self.down = np.maximum(vectors, 0), np.minimum(vectors, 0)

    def reaching(self, low: np.ndarray, high: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """Which anchors have a window that a score with a vector between ``low`` and ``high`` may fall into."""
        most, least = self.up @ high + self.down @ low, self.up @ low + self.down @ high
        return np.flatnonzero(((most[:, None] >= floor) & (least[:, None] <= self.high)).any(1))


def best_in_windows(blocks: DataFrame, anchors: Anchors, same_label: bool, k: int) -> DataFrame:
    """``anchor, window, id, score``: candidates for the ``k`` best rows of every window of every anchor."""
    shared = blocks.sparkSession.sparkContext.broadcast(anchors)
    n_windows = anchors.low.shape[1]

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a = shared.value
        for batch in batches:
            low, high = (np.array(batch.column(c).to_pylist(), float) for c in ("low", "high"))
            needed = [len(a.reaching(x, y, a.low)) > 0 for x, y in zip(low, high)]
            yield batch.select(["block"]).filter(pa.array(needed, pa.bool_()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a = shared.value
        floor, kept = a.low.copy(), np.zeros((3, 0), np.int64)  # window, score, id

        def best(rows: np.ndarray) -> np.ndarray:
            rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
            first = np.searchsorted(rows[0], rows[0])
            place = np.arange(rows.shape[1]) - first
            last = place == k - 1
            floor.ravel()[rows[0, last]] = rows[1, last]
            return rows[:, place < k]

        for batch in batches:
            for b in range(len(batch)):
                low, high, ids, labels, x = (batch.column(c)[b].values.to_numpy()
                                             for c in ("low", "high", "ids", "labels", "vectors"))
                x = x.reshape(len(ids), -1).astype(float).T
                near = a.reaching(low.astype(float), high.astype(float), floor)
                for part in np.array_split(near, -(-len(near) // 1024) or 1):
                    scores = a.vectors[part] @ x
                    fits = ((labels == a.labels[part, None]) == same_label) & (ids != a.ids[part, None])
                    for w in range(n_windows):
                        i, j = np.nonzero(fits & (scores >= floor[part, w, None]) & (scores <= a.high[part, w, None]))
                        kept = np.hstack([kept, [part[i] * n_windows + w, scores[i, j].astype(np.int64), ids[j]]])
                    if kept.shape[1] > COLLECTED:
                        kept = best(kept)
                kept = best(kept)
        yield pa.RecordBatch.from_arrays(
            [pa.array(a.ids[kept[0] // n_windows]), pa.array(kept[0] % n_windows), pa.array(kept[2]), pa.array(kept[1])],
            ["anchor", "window", "id", "score"])

    needed = blocks.select("block", "low", "high").mapInArrow(choose, "block bigint").checkpoint()
    if needed.count() <= BROADCAST_BLOCKS:
        needed = F.broadcast(needed)
    read = blocks.join(needed, "block", "left_semi").select("low", "high", "ids", "labels", "vectors")
    return read.mapInArrow(score, "anchor bigint, window bigint, id bigint, score bigint")


def _ranked(rows: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def own_block_anchors(blocks: DataFrame, positives: int) -> DataFrame:
    """``id, label, vector, floor``: the anchors, with the lowest score that one of their best positives can have.

    It is the score of the last of ``positives`` in the anchor's own block, or null if that holds fewer.
    """

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in range(len(batch)):
                ids, labels, x = (batch.column(c)[b].values.to_numpy() for c in ("ids", "labels", "vectors"))
                at = np.flatnonzero(batch.column("anchors")[b].values.to_numpy(zero_copy_only=False))
                x = x.reshape(len(ids), -1)
                scores = x[at].astype(float) @ x.T.astype(float)
                fits = (labels == labels[at, None]) & (ids != ids[at, None])
                best = np.sort(np.where(fits, scores, -np.inf), axis=1)[:, -positives:]
                floor = [int(r[0]) if len(r) == positives and r[0] > -np.inf else None for r in best]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[at]), pa.array(labels[at]), pa.array(list(x[at]), pa.list_(pa.int64())),
                     pa.array(floor, pa.int64())], ["id", "label", "vector", "floor"])

    return blocks.select("ids", "labels", "anchors", "vectors").mapInArrow(
        look, "id bigint, label bigint, vector array<bigint>, floor bigint").dropDuplicates(["id"])


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30,
                   high: int = 90, id_column: str = "id", label_column: str = "label", vector_column: str = "vector",
                   block: int = BLOCK, portion: int = PORTION) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vector_column`` holds arrays of whole numbers. For each of an anchor's ``positives`` best rows of its
    label, up to ``negatives`` rows of other labels with ``low`` to ``high`` percent of its score are ranked,
    best first; equal scores are ordered by id.
    """
    spark = rows.sparkSession
    x = F.col(vector_column)
    usable = F.coalesce(F.forall(x, lambda v: v.isNotNull() & v.between(-LARGEST, LARGEST)), F.lit(False))
    rows = rows.where(usable & (F.size(x) <= 8192)).select(
        F.col(id_column).cast("bigint").alias("id"), F.col(label_column).cast("bigint").alias("label"),
        x.cast("array<bigint>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    path = scratch_path(spark, "vector-blocks")
    width = write_blocks(rows.where("id IS NOT NULL AND label IS NOT NULL"), path, block)
    blocks = spark.read.schema(_BLOCKS).parquet(path)
    anchors = own_block_anchors(blocks, positives).checkpoint()
    n_portions = -(-anchors.count() // portion)
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    out = spark.createDataFrame([], schema)
    for p in range(n_portions):
        rows_p = anchors.where(F.pmod(F.xxhash64("id"), F.lit(n_portions)) == p).toArrow().combine_chunks()
        if not len(rows_p):
            continue
        ids, labels = rows_p["id"].to_numpy(), rows_p["label"].to_numpy()
        vectors = _matrix(rows_p["vector"].combine_chunks(), width)
        floor = rows_p["floor"].fill_null(_NONE).to_numpy().astype(float)[:, None]
        found = best_in_windows(blocks, Anchors(ids, labels, vectors, floor, np.full_like(floor, np.inf)), True, positives)
        best = _ranked(found, positives).select("anchor", (F.col("rank") - 1).cast("bigint").alias("window"),
                                                F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
        near = best.toArrow()  # at most ``positives`` rows for each anchor of the portion
        number = np.argsort(ids)[np.searchsorted(np.sort(ids), near["anchor"].to_numpy())]
        window, score = near["window"].to_numpy(), near["positive_score"].to_numpy()
        least, most = np.full((len(ids), positives), np.inf), np.full((len(ids), positives), -np.inf)
        least[number, window], most[number, window] = -(-low * score // 100), high * score // 100
        found = best_in_windows(blocks, Anchors(ids, labels, vectors, least, most), False, negatives)
        out = out.unionByName(_ranked(found, negatives).join(best, ["anchor", "window"]).select(
            F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).checkpoint())
    return out


def whole_numbers(vector: str, factor: int = 256) -> Column:
    """Components times ``factor``, rounded down; null for one that is null or not finite."""
    finite = lambda v: ~F.isnan(v) & (F.abs(v) < float("inf"))
    return F.transform(vector, lambda v: F.when(finite(v), F.floor(factor * v.cast("double"))))
