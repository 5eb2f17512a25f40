"""Joins that stay balanced when one key holds a large share of the rows.

A shuffled join sends every row of a key to one task, so a key holding a third of the
rows makes one task do a third of the work. Adaptive execution can split such a
partition at run time; these helpers do it explicitly and independently of it:

1. ``frequent_values`` finds, in one pass without a shuffle, every value that occurs in
   more than a ``support`` fraction of the rows (possibly with some that do not). At most
   ``1 / support`` values come back to the driver, so their number is bounded.
2. ``split_hot_join`` spreads the rows of those keys over ``SALTS`` portions and repeats the other
   side's rows of these keys once per portion, in one join that reads each side once.

The result equals the plain join; only the physical work is divided differently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SUPPORT = 0.01
SALTS = 16


def frequent_values_of(df: DataFrame, columns: Sequence[str], support: float = DEFAULT_SUPPORT) -> dict[str, list]:
    """For each column, candidate values with a row share above ``support`` (at most
    1/support each), all found in one pass over ``df``."""
    if not 0 < support < 1:
        raise ValueError("support must lie strictly between 0 and 1")
    row = df.select(*columns).stat.freqItems(list(columns), support).first()
    return {c: ([v for v in row[i] if v is not None] if row is not None else []) for i, c in enumerate(columns)}


def frequent_values(df: DataFrame, column: str, support: float = DEFAULT_SUPPORT) -> list:
    """Candidate values of ``column`` with a row share above ``support`` (at most 1/support)."""
    return frequent_values_of(df, [column], support)[column]


def split_hot_join(left: DataFrame, right: DataFrame, on, how: str = "inner",
                   hot: Sequence | None = None, hot_column: str | None = None, salts: int = SALTS) -> DataFrame:
    """``left.join(right, on, how)`` with left rows of ``hot`` keys spread over ``salts`` portions.

    ``on`` is a column name or a list of names; ``hot`` lists values of ``hot_column``
    (default: ``on`` itself), which must be one of the join columns. ``how`` may be
    ``inner``, ``left``, ``left_semi`` or ``left_anti``: each left row's result depends
    only on the right rows of its own key, all of which are in every portion.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    if not hot:
        return left.join(right, on, how)
    column = hot_column or on
    if not isinstance(column, str):
        raise ValueError("name the join column that holds the hot values")
    is_hot = F.col(column).isin(list(hot))
    portion = F.pmod(F.xxhash64(*left.columns), F.lit(salts)).cast("int")
    portions = F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted = left.withColumn("_salt", F.when(is_hot, portion).otherwise(F.lit(0)))
    keys = [on] if isinstance(on, str) else list(on)
    return salted.join(right.withColumn("_salt", F.explode(portions)), [*keys, "_salt"], how).drop("_salt")
