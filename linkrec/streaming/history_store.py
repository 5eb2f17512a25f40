"""Editor histories in a table that new revisions can be merged into.

The table is an ordinary Parquet table that is only appended to, partitioned by a hash of the user. Each
merge adds one row for every user whose history it changes, and a user's latest row counts. Histories need
each page's first-edit time to absorb late rows, so a row keeps ``pages`` as
``array<struct<first_ts, page_id>>`` sorted by time, plus a ``heavy`` flag. A user with more than ``max_pages``
distinct pages is marked heavy and loses the list: distinct-page counts only grow, so a heavy user never
comes back.

A merge reduces the new revisions to one row per (user, page) and then to one per user, as in the table, and
reads only the partitions of their users. Each user's two rows then meet in a single join. Revisions without any new or earlier first edit, such as those of a repeated merge, add no row. The
content always equals a full rebuild over every revision seen. One writer at a time is assumed. To shed
replaced rows, write :func:`read_store` to a new place with :func:`write_rows`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrec.operators import editors
from linkrec.operators.skew import frequent_values, split_hot_join
from linkrec.session import checkpoint_root, filesystem

PAGES = "array<struct<first_ts: timestamp, page_id: bigint>>"
USER_SCHEMA = f"user_id bigint, heavy boolean, pages {PAGES}"
BUCKETS = 64


def _rows(spark: SparkSession, root: str) -> DataFrame:
    """All rows ever added, or an empty table."""
    fs, path = filesystem(spark, root)
    schema = f"{USER_SCHEMA}, merge bigint, bucket int"
    return spark.read.schema(schema).parquet(root) if fs.exists(path) else spark.createDataFrame([], schema)


def _latest(rows: DataFrame) -> DataFrame:
    newest = rows.groupBy("user_id").agg(F.max_by(F.struct("heavy", "pages"), "merge").alias("r"))
    return newest.select("user_id", "r.heavy", "r.pages")


def user_bucket():
    return F.pmod(F.xxhash64(F.col("user_id")), F.lit(BUCKETS)).cast("int")


def write_rows(users: DataFrame, root: str, merge: int = 1) -> None:
    """Append ``user_id, heavy, pages`` rows as those of merge number ``merge``."""
    users.withColumns({"merge": F.lit(merge).cast("bigint"), "bucket": user_bucket()}).hint(
        "rebalance", "bucket").write.mode("append").partitionBy("bucket").parquet(root)


def read_store(spark: SparkSession, root: str) -> DataFrame:
    """``user_id, heavy, pages``: the latest row of every user."""
    return _latest(_rows(spark, root))


def store_histories(store: DataFrame) -> DataFrame:
    """``user_id, page_ids`` of the users who are not heavy editors."""
    return store.where(~F.col("heavy")).select("user_id", F.col("pages")["page_id"].alias("page_ids"))


def read_histories_store(spark: SparkSession, root: str) -> DataFrame:
    return store_histories(read_store(spark, root))


def batch_histories(pairs: DataFrame, max_pages: int = editors.DEFAULT_MAX_PAGES) -> DataFrame:
    """``user_id, heavy, pages``: the store that the first edits ``user_id, page_id, first_ts`` alone would give."""
    heavy = editors.pages_per_user(pairs).where(F.col("n_pages") > max_pages).select("user_id").checkpoint()
    light = split_hot_join(pairs, heavy, "user_id", "left_anti", frequent_values(pairs, "user_id"))
    listed = light.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("first_ts", "page_id"))).alias("pages"))
    return listed.select("user_id", F.lit(False).alias("heavy"), "pages").unionByName(
        heavy.select("user_id", F.lit(True).alias("heavy"), F.array().cast(PAGES).alias("pages")))


def merged_histories(store: DataFrame, batch: DataFrame, max_pages: int = editors.DEFAULT_MAX_PAGES) -> DataFrame:
    """``user_id, heavy, pages, changed``: the users of ``batch`` after it is merged into ``store``, without those
    who were heavy before.

    Both have one row per user with at most ``max_pages`` pages, so the lists are merged within a row.
    """
    old = store.select("user_id", F.col("heavy").alias("was_heavy"), F.col("pages").alias("before"))
    by_page = F.sort_array(F.transform(F.concat(F.coalesce("before", F.array().cast(PAGES)), "pages"),
                                       lambda x: F.struct(x["page_id"], x["first_ts"])))
    both = batch.join(old, "user_id", "left").where("was_heavy IS NOT TRUE").withColumn("by_page", by_page)
    first = F.filter("by_page", lambda x, i: (i == 0) | ~F.get("by_page", i - 1)["page_id"].eqNullSafe(x["page_id"]))
    merged = both.withColumn("pages", F.sort_array(F.transform(first, lambda x: F.struct(x["first_ts"], x["page_id"]))))
    heavy = F.col("heavy") | (F.size("pages") > max_pages)
    return merged.select(
        "user_id", heavy.alias("heavy"), F.when(heavy, F.array().cast(PAGES)).otherwise(F.col("pages")).alias("pages"),
        (heavy | ~F.col("pages").eqNullSafe(F.col("before"))).alias("changed"))


def upsert_histories(spark: SparkSession, root: str, revisions: DataFrame, max_pages: int = editors.DEFAULT_MAX_PAGES,
                     **filter_options) -> int:
    """Merge raw revisions into the table at ``root``; returns how many users' histories changed.

    ``filter_options`` go to :func:`linkrec.operators.editors.filter_revisions`
    (``min_date``, ``min_bytes``, ``minor``).
    """
    checkpoint_root(spark)
    kept = editors.filter_revisions(revisions, distinct=False, **filter_options)
    pairs = editors.first_edits(kept).checkpoint()
    named = [r.bucket for r in pairs.select(user_bucket().alias("bucket")).distinct().collect()]  # at most BUCKETS
    rows = _rows(spark, root)
    before = _latest(rows.where(F.col("bucket").isin(named)))
    # Written before they are filtered: a filter would move below the columns it tests and merge the lists again.
    merged = merged_histories(before, batch_histories(pairs, max_pages), max_pages).checkpoint()
    merged = merged.where("changed").drop("changed")
    n_changed = merged.count()
    if n_changed:
        write_rows(merged, root, (rows.agg(F.max("merge")).first()[0] or 0) + 1)
    return n_changed
