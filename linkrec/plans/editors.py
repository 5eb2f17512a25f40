"""Queries over page revisions (``revision``): filtering, heavy editors and edit histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrec.operators import activity, editors
from linkrec.plans import jobs
from linkrec.session import scratch_path
from linkrec.sources.histories import read_histories
from linkrec.sources.tables import revisions_table


def kept_revisions_sql(minor: bool = False) -> str:
    """DuckDB: kept revisions with the default thresholds, one row per rev_id."""
    return f"""
SELECT DISTINCT rev_id, user_id, user_name, page_id, coalesce(redirect_title, page_title) AS title, bytes, ts
FROM revision
WHERE page_ns = 0 AND NOT user_deleted AND user_id IS NOT NULL AND user_id <> 0 AND minor = {str(minor).lower()}
  AND NOT contains(lower(user_name), 'bot') AND ts > TIMESTAMPTZ '2015-02-01 00:00:00+00' AND bytes >= 50
"""


def _history_sql(minor: bool = False) -> str:
    return f"""
WITH kept AS ({kept_revisions_sql(minor)}),
pairs AS (SELECT user_id, page_id, min(ts) AS first_ts FROM kept GROUP BY user_id, page_id),
heavy AS (SELECT user_id FROM pairs GROUP BY user_id HAVING count(*) > 1000)
SELECT user_id, list(page_id ORDER BY first_ts, page_id) AS page_ids FROM pairs
WHERE user_id NOT IN (SELECT user_id FROM heavy) GROUP BY user_id
"""


FILTERED_REVISIONS_SQL = kept_revisions_sql()

HEAVY_EDITORS_SQL = f"""
WITH kept AS ({FILTERED_REVISIONS_SQL})
SELECT user_id, CAST(count(DISTINCT page_id) AS BIGINT) AS n_pages FROM kept GROUP BY user_id
HAVING count(DISTINCT page_id) > 1000
"""

REVISIONS_WITHOUT_HEAVY_EDITORS_SQL = f"""
WITH kept AS ({FILTERED_REVISIONS_SQL}), heavy AS ({HEAVY_EDITORS_SQL})
SELECT * FROM kept WHERE user_id NOT IN (SELECT user_id FROM heavy)
"""

EDITOR_ACTIVITY_HISTOGRAM_SQL = f"""
WITH kept AS ({FILTERED_REVISIONS_SQL}),
per_user AS (SELECT user_id, count(DISTINCT page_id) AS n FROM kept GROUP BY user_id)
SELECT CAST(n AS BIGINT) AS n_pages, CAST(count(*) AS BIGINT) AS n_users FROM per_user WHERE n < 500 GROUP BY n
"""

BOUNDED_EDIT_SETS_SQL = f"""
WITH kept AS ({FILTERED_REVISIONS_SQL}),
stats AS (SELECT user_id, count(*) AS e, count(DISTINCT page_id) AS p, count(DISTINCT title) AS t
          FROM kept GROUP BY user_id)
SELECT user_id, list_sort(list(DISTINCT page_id)) AS page_ids FROM kept
WHERE user_id IN (SELECT user_id FROM stats WHERE p BETWEEN 10 AND 200 AND abs(e - p) < 10 AND t = p)
GROUP BY user_id
"""

EDIT_HISTORY_POSITIONS_SQL = f"""
WITH kept AS ({FILTERED_REVISIONS_SQL}),
pairs AS (SELECT user_id, page_id, min(ts) AS first_ts FROM kept GROUP BY user_id, page_id),
heavy AS (SELECT user_id FROM pairs GROUP BY user_id HAVING count(*) > 1000)
SELECT user_id, page_id, first_ts,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY first_ts, page_id) AS INTEGER) AS position
FROM pairs WHERE user_id NOT IN (SELECT user_id FROM heavy)
"""

EDIT_HISTORY_SQL = _history_sql(minor=False)
MINOR_EDIT_HISTORY_SQL = _history_sql(minor=True)

UNIQUE_EDIT_HISTORY_SQL = f"""
WITH kept AS ({FILTERED_REVISIONS_SQL}),
pairs AS (SELECT user_id, page_id, min(ts) AS first_ts FROM kept GROUP BY user_id, page_id),
stats AS (SELECT user_id, count(*) AS e, count(DISTINCT page_id) AS p, count(DISTINCT title) AS t
          FROM kept GROUP BY user_id)
SELECT user_id, list(page_id ORDER BY first_ts, page_id) AS page_ids FROM pairs
WHERE user_id IN (SELECT user_id FROM stats WHERE p <= 1000 AND p = t AND e - p <= 20)
GROUP BY user_id
"""


def _revs(spark, tables_dir):
    return revisions_table(spark, tables_dir)


def filtered_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliberate human article edits: no bots, anonymous, hidden, minor, tiny or old edits."""
    return editors.filter_revisions(_revs(spark, tables_dir))


def heavy_editors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likely bots: users with more than 1000 distinct pages among kept revisions."""
    return editors.heavy_editors(editors.filter_revisions(_revs(spark, tables_dir), distinct=False))


def approx_heavy_editors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy editors from approximate distinct-page counts, in one aggregation."""
    return editors.approx_heavy_editors(editors.filter_revisions(_revs(spark, tables_dir), distinct=False))


def revisions_without_heavy_editors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept revisions of users who are not heavy editors."""
    kept = editors.filter_revisions(_revs(spark, tables_dir))
    return editors.drop_heavy_editors(kept, editors.heavy_editors(kept)).select(*editors.REVISION_COLUMNS)


def editor_activity_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per distinct-page count, for counts below 500."""
    return editors.editor_activity_histogram(editors.filter_revisions(_revs(spark, tables_dir), distinct=False))


def bounded_edit_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page sets of moderately active editors with consistent titles and few repeat edits."""
    return editors.bounded_edit_sets(editors.filter_revisions(_revs(spark, tables_dir)))


def edit_history_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edit histories in long form: one row per editor and page with its 1-based position."""
    return editors.edit_history_positions(editors.filter_revisions(_revs(spark, tables_dir), distinct=False))


def _history_job(spark, tables_dir, name, **options) -> DataFrame:
    out = scratch_path(spark, name)
    jobs.edit_history_job(_revs(spark, tables_dir), out, **options)
    return read_histories(spark, out)


def edit_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the edit history job; returns the written JSON-lines histories read back."""
    return _history_job(spark, tables_dir, "edit-histories")


def unique_edit_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edit history job limited to editors with one title per page and few repeats."""
    return _history_job(spark, tables_dir, "unique-edit-histories", unique=True)


def minor_edit_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edit history job run over minor edits only."""
    return _history_job(spark, tables_dir, "minor-edit-histories", minor=True)


STRIPPED_EDIT_HISTORIES_SQL = f"""
WITH kept AS ({FILTERED_REVISIONS_SQL.replace("FROM revision", "FROM fr_revision")}),
pairs AS (SELECT user_id, page_id, min(ts) AS first_ts FROM kept GROUP BY user_id, page_id),
hist AS (SELECT user_id, list(page_id ORDER BY first_ts, page_id) AS page_ids FROM pairs GROUP BY user_id),
stats AS (SELECT user_id, count(*) AS e, count(DISTINCT page_id) AS p, count(DISTINCT title) AS t,
                 count(DISTINCT translate(title, '\\''(),', '')) AS s FROM kept GROUP BY user_id)
SELECT user_id, page_ids, t AS n_titles, s AS n_stripped_titles, t = p AND e - p <= 20 AS unique_exact,
       s = p AND e - p <= 20 AS unique_stripped
FROM hist JOIN stats USING (user_id) WHERE p <= 1000
"""


def stripped_edit_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histories of the French wiki's editors, with how many titles the lossy title form merges."""
    revs = revisions_table(spark, tables_dir, "fr_revision")
    return editors.title_form_histories(editors.filter_revisions(revs))


def editor_period_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that each editor of the third wiki edited in rolling years, answered from stored monthly summaries."""
    kept = editors.filter_revisions(revisions_table(spark, tables_dir, "fr_revision"), distinct=False)
    path = scratch_path(spark, "monthly-pages")
    activity.monthly_pages(kept).write.parquet(path)
    return activity.rolling_pages(spark.read.parquet(path))
