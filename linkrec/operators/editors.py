"""Editor histories from page revisions.

Revisions are filtered to deliberate human article edits, likely bots (users with more
than ``max_pages`` distinct pages) are removed, and each remaining user's distinct pages are
listed in order of first edit.

Scale notes. One editor may hold a large share of all revisions. Every per-user step is
therefore preceded by a reduction to one row per (user, page), whose shuffle is keyed on
both columns and spreads a hot user's rows, and per-user counts use map-side partial
aggregation. Arrays are only collected after heavy editors are removed, so no collected
list is longer than ``max_pages``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrec.functions.titles import STRIPPED_CHARS
from linkrec.session import checkpoint_root

# The default cutoff: revisions must be strictly later than 1 February 2015, 00:00 UTC.
DEFAULT_MIN_DATE = datetime(2015, 2, 1, tzinfo=timezone.utc)
DEFAULT_MIN_BYTES = 50
DEFAULT_MAX_PAGES = 1000
DEFAULT_MAX_REPEATS = 20

REVISION_COLUMNS = ["rev_id", "user_id", "user_name", "page_id", "title", "bytes", "ts"]


def _as_utc(d) -> datetime:
    if isinstance(d, str):
        d = datetime.fromisoformat(d)
    if d.tzinfo is None:
        d = d.replace(tzinfo=timezone.utc)
    return d


def timestamp_literal(d) -> Column:
    """A timestamp literal for ``d`` (naive values are UTC), independent of the session zone."""
    d = _as_utc(d)
    micros = int((d - datetime(1970, 1, 1, tzinfo=timezone.utc)).total_seconds() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def kept_revision(revs: DataFrame, min_date=DEFAULT_MIN_DATE, min_bytes: int = DEFAULT_MIN_BYTES,
                  minor: bool = False) -> Column:
    """The filter predicate: a named, visible, non-bot article edit of the given minor flag,
    strictly after ``min_date`` and at least ``min_bytes`` large (page size after the edit).

    The bot test is a substring test on the lower-cased name, so ``Abbott`` is dropped too.
    Columns a source does not have (the TSV keeps only visible article edits) are not tested.
    """
    cond = (
        F.col("user_id").isNotNull() & (F.col("user_id") != 0)
        & (F.col("minor") == F.lit(minor))
        & ~F.lower(F.col("user_name")).contains("bot")
        & (F.col("ts") > timestamp_literal(min_date))
        & (F.col("bytes") >= min_bytes)
    )
    if "page_ns" in revs.columns:
        cond = (F.col("page_ns") == 0) & cond
    if "user_deleted" in revs.columns:
        cond = ~F.col("user_deleted") & cond
    return cond


def filter_revisions(revs: DataFrame, min_date=DEFAULT_MIN_DATE, min_bytes: int = DEFAULT_MIN_BYTES,
                     minor: bool = False, distinct: bool = True) -> DataFrame:
    """Kept revisions: ``rev_id, user_id, user_name, page_id, title, bytes, ts``.

    ``title`` is the redirect target when the page is a redirect, else the page title. With
    ``distinct`` repeated rows of one ``rev_id`` count once (a shuffle on ``rev_id``); steps
    that only need first edits or distinct pages pass ``distinct=False`` to skip it.
    """
    title = F.coalesce(F.col("redirect_title"), F.col("page_title")) if "redirect_title" in revs.columns \
        else F.col("page_title")
    rev_id = F.col("rev_id") if "rev_id" in revs.columns else F.lit(None).cast("bigint")
    kept = revs.where(kept_revision(revs, min_date, min_bytes, minor)).select(
        rev_id.alias("rev_id"), "user_id", "user_name", "page_id", title.alias("title"), "bytes", "ts")
    if distinct and "rev_id" in revs.columns:
        kept = kept.dropDuplicates(["rev_id"])
    return kept


def first_edits(revs: DataFrame) -> DataFrame:
    """``user_id, page_id, first_ts``: one row per distinct (user, page) with its earliest edit."""
    return revs.groupBy("user_id", "page_id").agg(F.min("ts").alias("first_ts"))


def pages_per_user(pairs: DataFrame) -> DataFrame:
    """``user_id, n_pages`` from one-row-per-(user, page) input; partial counts combine map-side."""
    return pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_pages"))


def heavy_editors(revs: DataFrame, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """``user_id, n_pages``: users with more than ``max_pages`` distinct pages (not edits)."""
    pairs = revs.select("user_id", "page_id").distinct()
    return pages_per_user(pairs).where(F.col("n_pages") > max_pages)


def approx_heavy_editors(revs: DataFrame, max_pages: int = DEFAULT_MAX_PAGES, rsd: float = 0.02) -> DataFrame:
    """Heavy editors from HyperLogLog++ distinct-page estimates in a single aggregation.

    Each user's sketch is built map-side and merged after one shuffle of sketches, instead of
    shuffling every distinct (user, page) pair; ``rsd`` is the relative standard deviation.
    """
    est = revs.groupBy("user_id").agg(F.approx_count_distinct("page_id", rsd).alias("n_pages"))
    return est.where(F.col("n_pages") > max_pages)


def drop_heavy_editors(revs: DataFrame, heavy: DataFrame | None = None,
                       max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """Rows of ``revs`` whose user is not a heavy editor (a left anti join on ``user_id``).

    ``heavy`` defaults to :func:`heavy_editors` of ``revs`` with ``max_pages``. The
    heavy-editor set is small next to the revisions, so adaptive execution broadcasts it at
    run time and the revisions, hot editors included, are not shuffled for the join.
    """
    if heavy is None:
        heavy = heavy_editors(revs, max_pages)
    return revs.join(heavy.select("user_id"), "user_id", "left_anti")


def _collect_history(pairs: DataFrame) -> DataFrame:
    ordered = F.sort_array(F.collect_list(F.struct("first_ts", "page_id")))
    return pairs.groupBy("user_id").agg(ordered["page_id"].alias("page_ids"))


def light_first_edits(revs: DataFrame, max_pages: int = DEFAULT_MAX_PAGES, materialize: bool = True) -> DataFrame:
    """First edits of users with at most ``max_pages`` distinct pages.

    With ``materialize`` the (user, page) first edits are written once to the checkpoint
    folder: the heavy-editor count and the anti join both read that much smaller table
    instead of scanning and shuffling the revisions twice, and a lost executor resumes
    from it rather than from the revisions.
    """
    pairs = first_edits(revs)
    if materialize and not revs.isStreaming:
        checkpoint_root(revs.sparkSession)
        pairs = pairs.checkpoint()
    heavy = pages_per_user(pairs).where(F.col("n_pages") > max_pages)
    return drop_heavy_editors(pairs, heavy)


def edit_histories(revs: DataFrame, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """``user_id, page_ids``: each non-heavy user's distinct pages in first-edit order.

    Ties between equal first-edit times go to the smaller page id.
    """
    return _collect_history(light_first_edits(revs, max_pages))


def edit_history_positions(revs: DataFrame, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """``user_id, page_id, first_ts, position``: histories in long form, positions from 1."""
    w = Window.partitionBy("user_id").orderBy("first_ts", "page_id")
    return light_first_edits(revs, max_pages).withColumn("position", F.row_number().over(w))


def page_edits(revs: DataFrame) -> DataFrame:
    """``user_id, page_id, title, ts, n_edits``: each user's edits of a page under one title, with the
    time of the first.

    Written once to the checkpoint folder, so that histories, user selection and reported
    counts all come from one scan of the revisions. Input rows must be one per revision.
    """
    checkpoint_root(revs.sparkSession)
    return revs.groupBy("user_id", "page_id", "title").agg(
        F.min("ts").alias("ts"), F.count(F.lit(1)).alias("n_edits")).checkpoint()


def user_edit_stats(edits: DataFrame) -> DataFrame:
    """``user_id, n_edits, n_pages, n_titles, n_stripped_titles`` of :func:`page_edits` rows.

    Titles are counted as stored and without backslashes, apostrophes, parentheses and commas.
    """
    return edits.groupBy("user_id").agg(
        F.sum("n_edits").alias("n_edits"), F.count_distinct("page_id").alias("n_pages"),
        F.count_distinct("title").alias("n_titles"),
        F.count_distinct(F.translate("title", STRIPPED_CHARS, "")).alias("n_stripped_titles"))


def _histories_of(edits: DataFrame, stats: DataFrame, chosen: Column, max_pages: int) -> DataFrame:
    # The few heavy editors go first, by a small join, so that their many pages are not shuffled by user.
    light = drop_heavy_editors(edits, stats.where(F.col("n_pages") > max_pages))
    keep = stats.where((F.col("n_pages") <= max_pages) & chosen).select("user_id")
    return _collect_history(first_edits(light.join(keep, "user_id", "left_semi")))


def unique_edit_histories(revs: DataFrame, max_pages: int = DEFAULT_MAX_PAGES,
                          max_repeats: int = DEFAULT_MAX_REPEATS) -> DataFrame:
    """Histories of non-heavy users who name each page by one title and rarely repeat edits.

    Kept when distinct pages equal distinct titles (so editing a redirect and its target
    fails) and edits minus distinct pages is at most ``max_repeats``. Input rows must be one
    per revision (``filter_revisions`` with ``distinct=True``).
    """
    return unique_histories_of(page_edits(revs), max_pages, max_repeats)


def unique_histories_of(edits: DataFrame, max_pages: int = DEFAULT_MAX_PAGES,
                        max_repeats: int = DEFAULT_MAX_REPEATS) -> DataFrame:
    """:func:`unique_edit_histories` from :func:`page_edits` rows."""
    chosen = (F.col("n_pages") == F.col("n_titles")) & (F.col("n_edits") - F.col("n_pages") <= max_repeats)
    return _histories_of(edits, user_edit_stats(edits), chosen, max_pages)


def title_form_histories(revs: DataFrame, max_pages: int = DEFAULT_MAX_PAGES,
                         max_repeats: int = DEFAULT_MAX_REPEATS) -> DataFrame:
    """Histories with each user's titles counted as stored and stripped, to see whom the lossy form changes.

    ``user_id, page_ids, n_titles, n_stripped_titles, unique_exact, unique_stripped``; the flags say
    whether :func:`unique_edit_histories` keeps the user under that form of titles.
    """
    edits = page_edits(revs)
    stats = user_edit_stats(edits)
    rare = F.col("n_edits") - F.col("n_pages") <= max_repeats
    return _histories_of(edits, stats, F.lit(True), max_pages).join(stats, "user_id").select(
        "user_id", "page_ids", "n_titles", "n_stripped_titles",
        (rare & (F.col("n_titles") == F.col("n_pages"))).alias("unique_exact"),
        (rare & (F.col("n_stripped_titles") == F.col("n_pages"))).alias("unique_stripped"))


def bounded_edit_sets(revs: DataFrame, min_pages: int = 10, max_pages: int = 200, max_delta: int = 10) -> DataFrame:
    """``user_id, page_ids`` (ascending): page sets of users with ``min_pages``..``max_pages``
    distinct pages, fewer than ``max_delta`` repeat edits and as many titles as pages.

    Input rows must be one per revision. Users are chosen on counts before any list is built.
    """
    edits = page_edits(revs)
    chosen = (
        (F.col("n_pages") >= min_pages)
        & (F.abs(F.col("n_edits") - F.col("n_pages")) < max_delta)
        & (F.col("n_pages") == F.col("n_titles"))
    )
    histories = _histories_of(edits, user_edit_stats(edits), chosen, max_pages)
    return histories.select("user_id", F.array_sort("page_ids").alias("page_ids"))


def editor_activity_histogram(revs: DataFrame, below: int = 500) -> DataFrame:
    """``n_pages, n_users``: how many users edited exactly n distinct pages, for n < ``below``."""
    per_user = pages_per_user(revs.select("user_id", "page_id").distinct())
    return per_user.where(F.col("n_pages") < below).groupBy("n_pages").agg(F.count(F.lit(1)).alias("n_users"))
