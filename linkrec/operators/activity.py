"""How many pages editors edited in any run of months, from stored summaries.

A summary is a distinct-count sketch of the pages that one editor edited in one month, at most a few kilobytes.
Sketches of several months can be merged, and a page edited in more than one of them counts once. Small counts
are exact; large ones lie within a few percent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sketches have two to this power places: a standard error of 1.6 percent.
SKETCH_SIZE = 12


def monthly_pages(revs: DataFrame) -> DataFrame:
    """``user_id, month, pages``: a sketch of the distinct pages for every month (UTC) with edits."""
    month = F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("ts") / 86400).cast("int")), "month")
    return revs.groupBy("user_id", month.alias("month")).agg(F.hll_sketch_agg("page_id", F.lit(SKETCH_SIZE)).alias("pages"))


def pages_in_period(monthly: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """``user_id, n_pages``: distinct pages of every editor from one month to another, both included (``yyyy-MM``)."""
    within = F.col("month").between(F.lit(f"{first_month}-01").cast("date"), F.lit(f"{last_month}-01").cast("date"))
    return monthly.where(within).groupBy("user_id").agg(F.hll_sketch_estimate(F.hll_union_agg("pages")).alias("n_pages"))


def rolling_pages(monthly: DataFrame, n_months: int = 12) -> DataFrame:
    """``user_id, month, n_pages``: distinct pages in the ``n_months`` months that end with each month with edits."""
    later = F.explode(F.sequence(F.lit(0), F.lit(n_months - 1))).alias("later")
    spread = monthly.select("user_id", "month", "pages", later).select("user_id", F.add_months("month", F.col("later")).alias("month"), "pages")
    ends = monthly.select("user_id", "month")
    return spread.join(ends, ["user_id", "month"], "left_semi").groupBy("user_id", "month").agg(
        F.hll_sketch_estimate(F.hll_union_agg("pages")).alias("n_pages"))
