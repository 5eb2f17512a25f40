"""Queries mapping main-wiki (``en_page``) to second-wiki (``uk_page``) articles via ``wikidata_item``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrec.functions.titles import is_valid_title
from linkrec.operators import languages, links
from linkrec.plans import jobs
from linkrec.plans.editors import EDIT_HISTORY_POSITIONS_SQL, FILTERED_REVISIONS_SQL, HEAVY_EDITORS_SQL
from linkrec.operators import editors
from linkrec.plans.links import ARTICLE_EDGES_SQL, article_edges
from linkrec.session import scratch_path
from linkrec.sources.tables import pages_table, revisions_table, wikidata_table

TITLE_PAIRS_SQL = r"""
WITH raw AS (SELECT entity_id, sitelinks['enwiki'].title AS rl, sitelinks['ukwiki'].title AS rr FROM wikidata_item),
c AS (SELECT entity_id, rl, rr, replace(coalesce(rl, ''), ' ', '_') AS left_title,
             replace(coalesce(rr, ''), ' ', '_') AS right_title FROM raw)
SELECT entity_id, left_title, right_title FROM c
WHERE left_title <> '' AND right_title <> '' AND NOT regexp_matches(rl, '\p{Nd}') AND NOT regexp_matches(rr, '\p{Nd}')
"""

LANGUAGE_MAPPING_SQL = f"""
WITH pairs AS ({TITLE_PAIRS_SQL})
SELECT l.page_id AS left_id, r.page_id AS right_id FROM pairs p
JOIN en_page l ON l.ns = 0 AND l.is_redirect = 0 AND l.title = p.left_title
JOIN uk_page r ON r.ns = 0 AND r.is_redirect = 0 AND r.title = p.right_title
"""

LANGUAGE_PAIRS_STRIPPED_SQL = f"""
WITH pairs AS ({TITLE_PAIRS_SQL}),
keys AS (SELECT entity_id, nullif(translate(left_title, '''(),', ''), '') AS lk,
                nullif(translate(right_title, '''(),', ''), '') AS rk FROM pairs)
SELECT k.entity_id, l.page_id AS left_id, r.page_id AS right_id FROM keys k
JOIN en_page l ON l.ns = 0 AND l.is_redirect = 0 AND nullif(translate(l.title, '\\''(),', ''), '') = k.lk
JOIN uk_page r ON r.ns = 0 AND r.is_redirect = 0 AND nullif(translate(r.title, '\\''(),', ''), '') = k.rk
"""

UNMATCHED_TITLES_SQL = f"""
WITH pairs AS ({TITLE_PAIRS_SQL})
SELECT entity_id, left_title, right_title FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM uk_page u WHERE u.ns = 0 AND u.is_redirect = 0 AND u.title = p.right_title)
"""

CLEAN_WIKIDATA_TITLES_SQL = """
SELECT entity_id, e.key AS site, replace(coalesce(e.value.title, ''), ' ', '_') AS clean_title
FROM (SELECT entity_id, unnest(map_entries(sitelinks)) AS e FROM wikidata_item)
"""

DIGIT_FREE_TITLES_SQL = r"""
SELECT 'en' AS wiki, page_id, NOT regexp_matches(title, '\p{Nd}') AS valid FROM en_page
UNION ALL
SELECT 'uk' AS wiki, page_id, NOT regexp_matches(title, '\p{Nd}') AS valid FROM uk_page
"""

NON_REDIRECT_ARTICLES_SQL = """
SELECT 'en' AS wiki, page_id, title FROM en_page WHERE ns = 0 AND is_redirect = 0
UNION ALL
SELECT 'uk' AS wiki, page_id, title FROM uk_page WHERE ns = 0 AND is_redirect = 0
"""

RUN_COUNTS_SQL = f"""
SELECT 'kept_revisions' AS name, CAST(count(*) AS BIGINT) AS n FROM ({FILTERED_REVISIONS_SQL})
UNION ALL SELECT 'heavy_editors', CAST(count(*) AS BIGINT) FROM ({HEAVY_EDITORS_SQL})
UNION ALL SELECT 'title_pairs', CAST(count(*) AS BIGINT) FROM ({TITLE_PAIRS_SQL})
UNION ALL SELECT 'target_articles', CAST(count(*) AS BIGINT) FROM uk_page WHERE ns = 0 AND is_redirect = 0
"""


def _items(spark, tables_dir):
    return wikidata_table(spark, tables_dir)


def title_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity, usable normalised enwiki and ukwiki titles."""
    return languages.title_pairs(_items(spark, tables_dir))


def language_pairs_stripped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entity, main-wiki and second-wiki article ids matched on stripped titles (collisions kept)."""
    pairs = languages.title_pairs(_items(spark, tables_dir))
    return languages.map_languages(pairs, pages_table(spark, tables_dir, "en_page"),
                                   pages_table(spark, tables_dir, "uk_page"), "stripped")


def unmatched_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable title pairs whose second-wiki title names no non-redirect article there."""
    return languages.unmatched_titles(languages.title_pairs(_items(spark, tables_dir)),
                                      pages_table(spark, tables_dir, "uk_page"))


def unmatched_titles_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded random tenth of the unmatched title pairs, for manual inspection."""
    return languages.unmatched_titles(languages.title_pairs(_items(spark, tables_dir)),
                                      pages_table(spark, tables_dir, "uk_page"), fraction=0.1)


def clean_wikidata_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sitelink title in page-table form (underscores; a missing title is empty)."""
    return languages.sitelink_rows(_items(spark, tables_dir))


def digit_free_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page title of both wikis is free of decimal digits of any script."""
    def flag(name, wiki):
        return pages_table(spark, tables_dir, name).select(
            F.lit(wiki).alias("wiki"), "page_id", is_valid_title("title").alias("valid"))
    return flag("en_page", "en").unionByName(flag("uk_page", "uk"))


def non_redirect_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-redirect articles of both wikis, the match targets of the language mapping."""
    def arts(name, wiki):
        return links.non_redirect_articles(pages_table(spark, tables_dir, name)).select(
            F.lit(wiki).alias("wiki"), "page_id", "title")
    return arts("en_page", "en").unionByName(arts("uk_page", "uk"))


def language_mapping_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the language mapping job (enwiki to ukwiki); returns the written id pairs read back."""
    return jobs.language_mapping_job(
        pages_table(spark, tables_dir, "en_page"), pages_table(spark, tables_dir, "uk_page"),
        _items(spark, tables_dir), scratch_path(spark, "language-mapping")).output


def run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts the history and language jobs report, as ``name, n`` rows."""
    kept = editors.filter_revisions(revisions_table(spark, tables_dir))
    mapping = jobs.language_mapping_job(pages_table(spark, tables_dir, "en_page"),
                                        pages_table(spark, tables_dir, "uk_page"), _items(spark, tables_dir), None)
    history = jobs.count_frame(kept_revisions=kept, heavy_editors=editors.heavy_editors(kept))
    return history.unionByName(mapping.counts)


MISSING_TRANSLATIONS_JOB_SQL = f"""
WITH e AS ({ARTICLE_EDGES_SQL}),
n AS (SELECT dst, count(DISTINCT src) AS n FROM e WHERE src <> dst GROUP BY dst),
known AS (SELECT replace(sitelinks['enwiki'].title, ' ', '_') AS title FROM wikidata_item
          WHERE sitelinks['ukwiki'].title <> '')
SELECT page_id, title, coalesce(n.n, 0) AS n_linking FROM en_page p LEFT JOIN n ON n.dst = p.page_id
WHERE ns = 0 AND is_redirect = 0 AND NOT EXISTS (SELECT 1 FROM known k WHERE k.title = p.title)
"""


def missing_translations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles of the main wiki that the second wiki lacks, with the number of articles linking to each."""
    return languages.missing_translations(pages_table(spark, tables_dir), article_edges(spark, tables_dir),
                                          _items(spark, tables_dir))


TITLE_REPAIR_JOB_SQL = """
WITH a AS (SELECT page_id, title FROM fr_page WHERE ns = 0 AND is_redirect = 0),
u AS (SELECT DISTINCT entity_id, replace(sitelinks['frwiki'].title, ' ', '_') AS title FROM fr_item
      WHERE sitelinks['frwiki'].title <> ''),
w AS (SELECT * FROM u ANTI JOIN a USING (title)),
f AS (SELECT title, translate(title, '\\''(),', '') AS t FROM (SELECT title FROM a UNION SELECT title FROM w)),
g AS (SELECT title, list_distinct(list_transform(range(1, greatest(length(t) - 2, 1) + 1), lambda i: t[i:i + 2])) AS g
      FROM f WHERE t <> ''),
p AS (SELECT entity_id, w.title, page_id, x.g AS x, y.g AS y, len(list_intersect(x.g, y.g)) AS n
      FROM w JOIN g x ON x.title = w.title JOIN (a JOIN g y ON y.title = a.title) ON true)
SELECT entity_id, title, page_id, n / (len(x) + len(y) - n) AS similarity FROM p
WHERE 10 * n >= 6 * (len(x) + len(y) - n)
"""


def title_repair_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likely articles of the third wiki for entity titles that none of its articles carries."""
    return languages.similar_articles(wikidata_table(spark, tables_dir, "fr_item"),
                                      pages_table(spark, tables_dir, "fr_page"), "frwiki")


SECOND_WIKI_HISTORIES_JOB_SQL = f"""
WITH h AS ({EDIT_HISTORY_POSITIONS_SQL}), m AS ({LANGUAGE_MAPPING_SQL}),
r AS (SELECT user_id, right_id, min(position) AS place FROM h JOIN m ON left_id = page_id GROUP BY ALL),
u AS (SELECT user_id, count(*) FILTER (page_id NOT IN (SELECT left_id FROM m)) AS n_unmapped FROM h GROUP BY user_id)
SELECT user_id, list(right_id ORDER BY place, right_id) AS page_ids, any_value(n_unmapped) AS n_unmapped
FROM r JOIN u USING (user_id) GROUP BY user_id
"""


def second_wiki_histories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edit histories carried over to the second wiki's articles, also written as the recommender reads them."""
    return jobs.second_wiki_histories_job(
        revisions_table(spark, tables_dir), pages_table(spark, tables_dir, "en_page"),
        pages_table(spark, tables_dir, "uk_page"), _items(spark, tables_dir), scratch_path(spark, "second-wiki-histories")).output
