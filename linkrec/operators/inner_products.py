"""The items with the highest inner products for many queries, without scoring every pair.

An inner product is at most the product of both lengths. Items are therefore read from the longest to the
shortest, in blocks: once the ``k``-th best score of a query is above what the next block's longest item could
reach, its list is final and the query leaves the search. Only one block of items is with the tasks at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrec.operators.graph import number_vertices
from linkrec.session import checkpoint_root

FIRST_BLOCK = 1 << 12
LARGEST_BLOCK = 1 << 16
#: Scores that a task computes at a time; each takes about 16 bytes while the best are picked.
SCORES = 1 << 20
#: Room for rounding in single precision when lengths are compared with scores.
SLACK = 1e-5

_STATE = "id bigint, features array<float>, exclude array<bigint>, items array<bigint>, scores array<float>"


def _rows(values: pa.Array, width: int) -> np.ndarray:
    return values.flatten().to_numpy().reshape(len(values), width)


def _lists(flat: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(flat))


def _meet_block(queries: DataFrame, ids: np.ndarray, features: np.ndarray, next_length: float, k: int) -> DataFrame:
    """``queries`` with their best items so far, and ``done`` where no item of the next blocks can enter."""
    shared = queries.sparkSession.sparkContext.broadcast((ids, features))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, items = shared.value
        step = max(1, SCORES // max(1, len(ids)))
        for whole in batches:
            for at in range(0, len(whole), step):
                batch = whole.slice(at, step)
                mine = _rows(batch.column("features"), items.shape[1])
                scores = mine @ items.T
                skipped = batch.column("exclude")
                owner = np.repeat(np.arange(len(batch)), np.diff(skipped.offsets.to_numpy()))
                skipped = skipped.flatten().to_numpy()
                place = np.minimum(np.searchsorted(ids, skipped), len(ids) - 1)
                hit = ids[place] == skipped
                scores[owner[hit], place[hit]] = -np.inf
                best = np.argpartition(-scores, min(k, len(ids)) - 1, axis=1)[:, :k]
                n_new, old = best.shape[1], np.diff(batch.column("items").offsets.to_numpy())
                row = np.concatenate([np.repeat(np.arange(len(batch)), old), np.repeat(np.arange(len(batch)), n_new)])
                item = np.concatenate([batch.column("items").flatten().to_numpy(), ids[best].ravel()])
                score = np.concatenate([batch.column("scores").flatten().to_numpy(),
                                        np.take_along_axis(scores, best, 1).ravel()])
                real = score > -np.inf
                row, item, score = row[real], item[real], score[real]
                order = np.lexsort((item, -score, row))
                row, item, score = row[order], item[order], score[order]
                keep = np.arange(len(row)) - np.searchsorted(row, row) < k
                row, item, score = row[keep], item[keep], score[keep]
                sizes = np.bincount(row, minlength=len(batch))
                last = np.full(len(batch), -np.inf)
                last[row] = score  # the last of a row's scores, its lowest, is written last
                reach = np.linalg.norm(mine.astype(float), axis=1) * next_length
                done = (sizes == k) & (last > reach * (1 + SLACK)) | (next_length < 0)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in ("id", "features", "exclude")), _lists(item, sizes),
                     _lists(score.astype(np.float32), sizes), pa.array(done)],
                    ["id", "features", "exclude", "items", "scores", "done"])

    return queries.mapInArrow(meet, _STATE + ", done boolean")


def top_inner_products(queries: DataFrame, items: DataFrame, k: int, first_block: int = FIRST_BLOCK) -> DataFrame:
    """``id, items``: for every query the ids of the ``k`` items with the highest inner products, best first.

    ``queries`` has ``id, features`` and may have ``exclude``, ids of items that the query must not get; ``items``
    has ``id, features``. Features are arrays of floats of one size. Equal scores are ordered by id, though any of
    several items that tie for the last place may take it. A query without eligible items gets an empty list.
    """
    spark = queries.sparkSession
    checkpoint_root(spark)
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    sized = items.select(F.col("id").cast("bigint").alias("id"), F.col("features").cast("array<float>").alias("features"))
    sized = sized.withColumn("length", length).checkpoint()
    numbers = number_vertices(sized.orderBy(F.desc("length"), "id"))  # in this order
    placed = sized.join(numbers, "id").checkpoint()
    n_items = placed.count()
    empty = F.array().cast("array<bigint>")
    exclude = F.coalesce("exclude", empty) if "exclude" in queries.columns else empty
    waiting = queries.select(F.col("id").cast("bigint").alias("id"), F.col("features").cast("array<float>").alias("features"),
                             exclude.alias("exclude"), empty.alias("items"), F.array().cast("array<float>").alias("scores"))
    final = waiting.where(F.lit(n_items == 0)).select("id", "items")
    start, size = 0, first_block
    block = placed.where(F.col("node") < size).toArrow()
    while start < n_items:
        start, size = start + size, min(2 * size, max(first_block, LARGEST_BLOCK))
        following = placed.where((F.col("node") >= start) & (F.col("node") < start + size)).toArrow()
        next_length = max(following["length"].to_pylist(), default=-1.0)
        block = block.combine_chunks().sort_by("id")
        features = _rows(block["features"].combine_chunks(), len(block["features"][0]))
        met = _meet_block(waiting, block["id"].to_numpy(), features, next_length, k).checkpoint()
        final = final.unionByName(met.where("done").select("id", "items"))
        waiting, block = met.where("NOT done").drop("done"), following
        if waiting.isEmpty():
            break
    return final
