"""Rows of a document table as keys: an id alone may be null or repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrec.session import checkpoint_root

#: Up to so many listed rows, about 100 MB, go to every task instead of all texts through a shuffle.
BROADCAST_ROWS = 1_000_000


def unused(df: DataFrame, name: str) -> str:
    """A column name that starts with ``name`` and that ``df`` does not have."""
    taken = {c.lower() for c in df.columns}
    while f"_{name}".lower() in taken:
        name += "_"
    return f"_{name}"


def id_key(column: str) -> Column:
    """An id as a string that is never null, so that rows without an id still join."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def text_key(column: str) -> Column:
    """A hash that tells rows of one id apart by their text; a null text counts as empty."""
    return F.xxhash64(F.coalesce(F.col(column), F.lit("")))


def filter_rows(docs: DataFrame, named: DataFrame, keep: bool, id_column: str, text_column: str) -> DataFrame:
    """Rows of ``docs`` that ``named`` lists (``keep``) or does not list, all columns unchanged.

    ``named`` has two columns, an id and that row's ``text_key``.
    """
    row, text = unused(docs, "row"), unused(docs, "text")
    first, second = named.columns
    checkpoint_root(docs.sparkSession)
    listed = named.select(id_key(first).alias(row), F.col(second).alias(text)).checkpoint()
    if listed.count() <= BROADCAST_ROWS:
        listed = F.broadcast(listed)
    keyed = docs.withColumns({row: id_key(id_column), text: text_key(text_column)})
    return keyed.join(listed, [row, text], "left_semi" if keep else "left_anti").drop(row, text)
