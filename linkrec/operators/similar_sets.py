"""All pairs of similar sets from two tables, found by the rare members that they share.

Two sets that are similar enough share many members, so if each is ordered from rare to common members, the
first few shared ones must stand early in both. A single early member is shared by ever more sets as the tables
grow, by chance alone, so short sets meet only where three early members are the same, longer ones, which have
more of them, by two, and very long ones by one. Of the sets that meet, a 64-bit digest of each excludes nearly all that cannot
be similar, before they are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrec.session import checkpoint_root

#: How many early members sets meet by, up to which size of the smaller set.
MEETING = ((3, 14), (2, 50), (1, None))


def character_runs(text: str | Column, size: int = 3) -> Column:
    """The distinct runs of ``size`` characters of a text; a shorter text is its only run, an empty one has none."""
    text = F.col(text) if isinstance(text, str) else text
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(text) - size + 1, F.lit(1)))
    runs = F.transform(starts, lambda i: F.substring(text, i, F.lit(size)))
    return F.when(text != "", F.array_distinct(runs)).otherwise(F.array().cast("array<string>"))


def _share(size: Column, percent: int) -> Column:
    """The fewest members that a set of this size has in common with a similar one."""
    return F.floor((percent * size + 99) / 100).cast("int")


def _numbers_of_members(n: Column, percent: int) -> Column:
    """By how many members a set of size ``n`` meets similar ones; smaller and larger ones may need different numbers."""
    found, above = [], 0
    for most, size in MEETING:
        # The smaller set of a pair has from share(n) to n members; very small ones meet by all that they must share.
        low = F.greatest(_share(n, percent), F.lit(above + 1))
        high = n if size is None else F.least(n, F.lit(size))
        found += [F.when((low <= high) & (F.least(_share(low, percent), F.lit(most)) <= k) & (_share(high, percent) >= k), k)
                  for k in range(1, most + 1)]
        above = size
    return F.array_distinct(F.array_compact(F.array(*found)))


def _meeting_keys(sets: DataFrame, counts: DataFrame, percent: int) -> DataFrame:
    """``id, n, digest, key``: the keys by which a set meets every similar one, with its size and digest."""
    in_order = F.sort_array(F.collect_list(F.struct(F.coalesce("sets", F.lit(0)).alias("sets"), "member")))
    ranked = sets.select("id", F.explode("members").alias("member")).join(counts, "member", "left").groupBy("id").agg(
        in_order["member"].alias("members"), F.count(F.lit(1)).cast("int").alias("n"),
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.xxhash64("member"), F.lit(64)).cast("int"))).alias("digest"))
    n, k = F.col("n"), F.col("k")
    keys = ranked.withColumn("k", F.explode(_numbers_of_members(n, percent))).withColumn("early", n - _share(n, percent) + k)
    # Every choice of k early members, in their order.
    places, before = [], F.lit(0)
    for i in range(1, MEETING[0][0] + 1):
        keys = keys.withColumn(f"at{i}", F.explode(F.when(k >= i, F.sequence(before + 1, F.col("early") - k + i)).otherwise(F.array(F.lit(0)))))
        before = F.col(f"at{i}")
        places.append(F.when(k >= i, F.get("members", before - 1)))
    return keys.select("id", "n", "digest", F.xxhash64("k", *places).alias("key"))


def candidate_pairs(left: DataFrame, right: DataFrame, percent: int) -> DataFrame:
    """``left_id, right_id``: every pair that :func:`similar_sets` finds, and few others."""
    counts = right.select(F.explode("members").alias("member")).groupBy("member").agg(F.count(F.lit(1)).alias("sets")).checkpoint()
    one = _meeting_keys(left, counts, percent)
    other = _meeting_keys(right, counts, percent).toDF("right_id", "m", "other", "key")
    # A member whose bit the other digest lacks is not shared.
    lacking = lambda a, b: F.bit_count(F.col(a).bitwiseAND(F.bitwise_not(b)))
    shared = F.least(F.col("n") - lacking("digest", "other"), F.col("m") - lacking("other", "digest"))
    met = one.join(other, "key").where((100 + percent) * shared >= percent * (F.col("n") + F.col("m")))
    return met.select(F.col("id").alias("left_id"), "right_id").distinct()


def similar_sets(left: DataFrame, right: DataFrame, percent: int) -> DataFrame:
    """``left_id, right_id, similarity``: every pair with a Jaccard similarity of at least ``percent`` / 100.

    Both tables have ``id`` and ``members``, an array without repeats; ids are unique within their table. An empty
    set is similar to none. Members are ranked by how many sets of ``right`` hold them.
    """
    checkpoint_root(left.sparkSession)
    left, right = left.select("id", "members").checkpoint(), right.select("id", "members").checkpoint()
    pairs = candidate_pairs(left, right, percent)
    full = pairs.join(left.toDF("left_id", "x"), "left_id").join(right.toDF("right_id", "y"), "right_id")
    shared = F.size(F.array_intersect("x", "y"))
    either = F.size("x") + F.size("y") - shared
    return full.where(100 * shared >= percent * either).select("left_id", "right_id", (shared / either).alias("similarity"))
