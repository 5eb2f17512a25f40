"""Mix sources to target weights in a training order, by Pfair scheduling.

Each source is cut into blocks of equal size in a fixed pseudo-random order. With a target weight ``w``, block
``k`` is released at slot ``floor(k / w)`` and due by slot ``ceil((k + 1) / w)``. Taking the earliest deadline first
among released blocks keeps every source less than one block away from its target share at every moment.

The driver deals the slots, so their number is bounded: a block has ``BLOCK_BYTES`` bytes, or more where the corpus
would need over ``MOST_SLOTS`` slots. The slots of each source's blocks go to all tasks, and every document finds
its own by its place in its source. Every document is used once. When a source runs out, a new phase begins in
which the others go on at their relative weights; ``phase`` 0 is the part that has the full mixture.

A null source is a source of its own and a null text has no bytes. Sources without a weight
are an error, as are a weight that is not positive and more sources than ``MOST_SLOTS``. Rows that repeat an id stay
separate rows. Columns named ``phase``, ``slot`` or ``place`` are replaced by those of the result.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrec.llm.rows import unused

MOST_SLOTS = 1 << 20
BLOCK_BYTES = 1 << 16
#: Rows that one task orders at a time, on average.
ROWS_PER_PART = 20_000


def deal_slots(blocks: Mapping[str, int], weights: Mapping[str, float]) -> dict[str, list[tuple[int, int]]]:
    """``(phase, slot)`` of each source's blocks in turn: the earliest deadline first among released blocks."""
    if not all(weights[s] > 0 for s in blocks):
        raise ValueError("weights must be positive")
    dealt: dict[str, list[tuple[int, int]]] = {s: [] for s in blocks}
    start = phase = 0
    while left := {s: n - len(dealt[s]) for s, n in blocks.items() if n > len(dealt[s])}:
        scale = 2**60 / sum(weights[s] for s in left)
        parts = {s: max(1, int(weights[s] * scale)) for s in left}  # whole numbers, so no slot is lost to rounding
        whole = sum(parts.values())
        waiting = [(0, -(-whole // n), s, 0) for s, n in parts.items()]
        heapq.heapify(waiting)
        ready: list[tuple[int, str, int]] = []
        t = 0
        while True:
            while waiting and waiting[0][0] <= t:
                _, due, s, k = heapq.heappop(waiting)
                heapq.heappush(ready, (due, s, k))
            _, s, k = heapq.heappop(ready)
            dealt[s].append((phase, start + t))
            t += 1
            if k + 1 == left[s]:
                break
            heapq.heappush(waiting, ((k + 1) * whole // parts[s], -(-(k + 2) * whole // parts[s]), s, k + 1))
        start, phase = start + t, phase + 1
    return dealt


def tempered_weights(sizes: Mapping[str, int], exponent: float = 0.5) -> dict[str, float]:
    """Target weights that lift small sources: each source's size to the power ``exponent``."""
    return {s: float(max(n, 1)) ** exponent for s, n in sizes.items()}


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, id_column: str = "doc_id",
                source_column: str = "source", size_column: str = "n_bytes",
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with ``phase``, ``slot`` and ``place`` (within the slot): the order to train in.

    ``weights`` default to ``tempered_weights`` of the sources' bytes. Weights name a null source "".
    """
    names = {n: unused(docs, n) for n in ("src", "order", "part", "before", "in_part", "block", "slots")}
    src, order, part, before, in_part, block, slots = names.values()
    rows = docs.withColumns({src: F.coalesce(F.col(source_column).cast("string"), F.lit("")),
                             order: F.xxhash64(F.col(id_column).cast("string"))})
    size = F.coalesce(F.col(size_column), F.lit(0)).cast("bigint")
    n_parts = 1 << max(0, (rows.count() // ROWS_PER_PART).bit_length())
    # The top bits of the order: parts follow each other, so their number never changes the result.
    rows = rows.withColumn(part, F.floor((F.col(order) / 2.0**64 + 0.5) * n_parts))
    sums = rows.groupBy(src, part).agg(F.sum(size).alias(in_part))
    offsets = sums.withColumn(before, F.sum(in_part).over(Window.partitionBy(src).orderBy(part)) - F.col(in_part))
    offsets = offsets.select(src, part, before).checkpoint()
    sizes = {r[0]: r[1] for r in sums.groupBy(src).agg(F.sum(in_part)).collect()}
    weights = tempered_weights(sizes) if weights is None else weights
    if missing := sorted(set(sizes) - set(weights)):
        raise ValueError(f"no target weight for sources {missing[:5]}")
    if len(sizes) > MOST_SLOTS:
        raise ValueError(f"{len(sizes)} sources are more than the {MOST_SLOTS} slots")
    # One block of each source may be cut short, so sources count, too.
    block_bytes = max(block_bytes, -(-sum(sizes.values()) // max(1, MOST_SLOTS - len(sizes))))
    plan = deal_slots({s: n // block_bytes + 1 for s, n in sizes.items()}, weights)
    table = docs.sparkSession.createDataFrame(
        list(plan.items()), f"`{src}` string, `{slots}` array<struct<phase:int,slot:bigint>>")
    within = Window.partitionBy(src, part).orderBy(order, F.col(id_column), size)
    placed = rows.join(offsets, [src, part]).withColumn(
        block, F.floor((F.col(before) + F.sum(size).over(within.rowsBetween(Window.unboundedPreceding, 0)) - size)
                       / block_bytes))
    met = placed.join(F.broadcast(table), src).withColumn(slots, F.element_at(slots, (F.col(block) + 1).cast("int")))
    kept = [c for c in docs.columns if c.lower() not in ("phase", "slot", "place")]
    return met.select(*(F.col(f"`{c}`") for c in kept), F.col(slots)["phase"].alias("phase"), F.col(slots)["slot"].alias("slot"),
                      F.col(order).alias("place"))
