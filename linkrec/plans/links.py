"""Queries over the main wiki's page, redirect, link and category tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrec.functions.titles import stripped_title
from linkrec.operators import graph, links, sampling
from linkrec.plans import jobs
from linkrec.session import checkpoint_root, scratch_path
from linkrec.sources.edges import read_edge_list
from linkrec.sources.tables import categorylinks_table, pagelinks_table, pages_table, redirects_table


def _strip_sql(x: str) -> str:
    """DuckDB form of the stripped title key."""
    return f"nullif(translate({x}, '\\''(),', ''), '')"


ARTICLE_PAGES_SQL = "SELECT page_id, title, is_redirect > 0 AS is_redirect FROM en_page WHERE ns = 0"

TALK_PAGES_SQL = "SELECT page_id, title FROM en_page WHERE ns = 1"

ARTICLE_LINKS_SQL = "SELECT src, title FROM en_pagelink WHERE ns = 0 AND src_ns = 0"

PROJECT_CATEGORIES_SQL = (
    "SELECT page_id, category FROM en_categorylink "
    "WHERE starts_with(category, 'WikiProject') AND ends_with(category, 'articles')"
)

RESOLVED_REDIRECTS_SQL = (
    "SELECT r.page_id, p.page_id AS target_id FROM en_redirect r "
    "JOIN en_page p ON p.ns = 0 AND p.title = r.title WHERE r.ns = 0"
)

TITLE_INDEX_SQL = f"""
WITH hops AS ({RESOLVED_REDIRECTS_SQL})
SELECT title, page_id FROM en_page WHERE ns = 0 AND is_redirect = 0
UNION ALL
SELECT p.title, h.target_id AS page_id FROM en_page p JOIN hops h ON h.page_id = p.page_id
WHERE p.ns = 0 AND p.is_redirect > 0
"""

ARTICLE_EDGES_SQL = f"""
WITH idx AS ({TITLE_INDEX_SQL})
SELECT l.src, i.page_id AS dst FROM en_pagelink l JOIN idx i ON i.title = l.title
WHERE l.ns = 0 AND l.src_ns = 0
"""

ARTICLE_GRAPH_STRIPPED_SQL = f"""
WITH arts AS (SELECT page_id, title, is_redirect FROM en_page WHERE ns = 0),
hops AS (SELECT r.page_id, a.page_id AS target_id FROM en_redirect r
         JOIN arts a ON {_strip_sql('a.title')} = {_strip_sql('r.title')} WHERE r.ns = 0),
idx AS (SELECT {_strip_sql('title')} AS k, page_id FROM arts WHERE is_redirect = 0
        UNION ALL
        SELECT {_strip_sql('a.title')} AS k, h.target_id FROM arts a JOIN hops h ON h.page_id = a.page_id
        WHERE a.is_redirect > 0)
SELECT l.src, i.page_id AS dst FROM en_pagelink l JOIN idx i ON i.k = {_strip_sql('l.title')}
WHERE l.ns = 0 AND l.src_ns = 0
"""

ARTICLE_TOPICS_SQL = """
SELECT a.page_id, c.category FROM en_page a
JOIN en_page t ON t.ns = 1 AND t.title = a.title
JOIN en_categorylink c ON c.page_id = t.page_id
WHERE a.ns = 0 AND starts_with(c.category, 'WikiProject') AND ends_with(c.category, 'articles')
"""

ARTICLE_TOPICS_STRIPPED_SQL = f"""
WITH c AS (SELECT page_id, {_strip_sql('category')} AS category FROM en_categorylink)
SELECT a.page_id, c.category FROM en_page a
JOIN en_page t ON t.ns = 1 AND {_strip_sql('t.title')} = {_strip_sql('a.title')}
JOIN c ON c.page_id = t.page_id
WHERE a.ns = 0 AND starts_with(c.category, 'WikiProject') AND ends_with(c.category, 'articles')
"""

STRIPPED_PAGE_TITLES_SQL = f"SELECT page_id, {_strip_sql('title')} AS stripped FROM en_page"

DOUBLE_REDIRECTS_SQL = f"""
WITH hops AS ({RESOLVED_REDIRECTS_SQL})
SELECT h.page_id, h.target_id AS middle_id, n.target_id AS final_id FROM hops h
JOIN en_page m ON m.page_id = h.target_id AND m.ns = 0 AND m.is_redirect > 0
LEFT JOIN hops n ON n.page_id = h.target_id
"""

ORPHAN_ARTICLES_SQL = f"""
WITH e AS ({ARTICLE_EDGES_SQL})
SELECT page_id, title FROM en_page p WHERE ns = 0 AND is_redirect = 0
AND NOT EXISTS (SELECT 1 FROM e WHERE e.dst = p.page_id)
"""


def degrees_sql(edges: str) -> str:
    """DuckDB degrees of the edge relation ``edges`` (a table name or a parenthesised query)."""
    return f"""
SELECT id, CAST(sum(i) AS BIGINT) AS in_degree, CAST(sum(o) AS BIGINT) AS out_degree,
       CAST(CASE WHEN sum(i) > 0 THEN sum(o) // sum(i) ELSE 0 END AS BIGINT) AS out_rate
FROM (SELECT src AS id, 0 AS i, 1 AS o FROM {edges} UNION ALL SELECT dst AS id, 1 AS i, 0 AS o FROM {edges})
GROUP BY id
"""


def survivors_sql(edges: str, max_rate: int = 20) -> str:
    return f"SELECT * FROM ({degrees_sql(edges)}) WHERE in_degree > 0 AND out_degree > 0 AND out_rate <= {max_rate}"


def kept_edges_sql(edges: str, max_rate: int = 20) -> str:
    survivors = survivors_sql(edges, max_rate)
    return f"""
SELECT e.src, e.dst FROM {edges} e
WHERE e.src IN (SELECT id FROM ({survivors})) AND e.dst IN (SELECT id FROM ({survivors}))
"""


def out_rate_histogram_sql(edges: str, limit: int = 100) -> str:
    return (f"SELECT out_rate, CAST(count(*) AS BIGINT) AS n FROM ({degrees_sql(edges)}) "
            f"GROUP BY out_rate ORDER BY out_rate DESC LIMIT {limit}")


def graph_size_sql(edges: str) -> str:
    return f"""
SELECT (SELECT CAST(count(DISTINCT id) AS BIGINT) FROM (SELECT src AS id FROM {edges} UNION ALL SELECT dst FROM {edges}))
         AS n_vertices,
       (SELECT CAST(count(*) AS BIGINT) FROM {edges}) AS n_edges
"""


ARTICLE_GRAPH_SIZE_SQL = graph_size_sql(f"({ARTICLE_EDGES_SQL})")
ARTICLE_GRAPH_DEGREES_SQL = degrees_sql(f"({ARTICLE_EDGES_SQL})")
CLEAN_ARTICLE_GRAPH_SQL = kept_edges_sql(f"({ARTICLE_EDGES_SQL})")
ARTICLE_OUT_RATE_HISTOGRAM_SQL = out_rate_histogram_sql(f"({ARTICLE_EDGES_SQL})")


def _pages(spark, tables_dir):
    return pages_table(spark, tables_dir, "en_page")


def article_edges(spark: SparkSession, tables_dir: str, title_mode: str = "exact") -> DataFrame:
    """Redirect-resolved article link edges ``src, dst`` of the main wiki."""
    return links.article_graph(pagelinks_table(spark, tables_dir), _pages(spark, tables_dir),
                               redirects_table(spark, tables_dir), title_mode)


def _materialized_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article edges checkpointed to the shared folder, for operators that read them
    several times (degrees, hot-vertex detection, both cleaning joins)."""
    checkpoint_root(spark)
    return article_edges(spark, tables_dir).checkpoint()


def article_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles (namespace 0) of the main wiki, redirects included, with a boolean redirect flag."""
    return links.article_pages(_pages(spark, tables_dir))


def talk_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Talk pages (namespace 1), which carry project labels for the article of the same title."""
    return links.talk_pages(_pages(spark, tables_dir))


def article_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links from an article to an article title, before titles are resolved."""
    return links.article_links(pagelinks_table(spark, tables_dir))


def project_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category links that are project topic labels (``WikiProject...articles``)."""
    return links.project_categories(categorylinks_table(spark, tables_dir))


def resolved_redirects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each namespace-0 redirect with the id of the article carrying its target title."""
    return links.resolve_redirects(redirects_table(spark, tables_dir), _pages(spark, tables_dir))


def title_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every title a link may name, with the article id it leads to (one redirect hop)."""
    return links.title_index(_pages(spark, tables_dir), redirects_table(spark, tables_dir))


def article_graph_stripped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article graph with titles compared in the lossy stripped form, collisions included."""
    return article_edges(spark, tables_dir, "stripped")


def article_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project topic labels of articles, taken from their talk pages."""
    return links.article_topics(_pages(spark, tables_dir), categorylinks_table(spark, tables_dir))


def article_topics_stripped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic labels with titles and categories compared in stripped form."""
    return links.article_topics(_pages(spark, tables_dir), categorylinks_table(spark, tables_dir), "stripped")


def stripped_page_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lossy join key of every page title."""
    return _pages(spark, tables_dir).select("page_id", stripped_title("title").alias("stripped"))


def double_redirects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redirects pointing at another redirect, with where the chain continues."""
    return links.double_redirects(redirects_table(spark, tables_dir), _pages(spark, tables_dir))


def orphan_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-redirect articles that no resolved article link reaches."""
    return links.orphan_articles(pagelinks_table(spark, tables_dir), _pages(spark, tables_dir),
                                 redirects_table(spark, tables_dir))


def article_graph_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertex and edge counts of the resolved article graph."""
    return graph.graph_size(article_edges(spark, tables_dir))


def article_graph_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degrees and out/in rate of every vertex of the resolved article graph."""
    return graph.vertex_degrees(article_edges(spark, tables_dir))


def article_out_rate_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices per out/in rate of the article graph, for the 100 highest rates."""
    return graph.out_rate_histogram(article_edges(spark, tables_dir))


def clean_article_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the article graph and clean it in one run; the kept edges are written as text.

    Returns the written edge list read back.
    """
    out = scratch_path(spark, "clean-article-graph")
    _, kept = graph.clean_graph(_materialized_edges(spark, tables_dir))
    jobs.write_edges(kept, out)
    return read_edge_list(spark, out)


def article_neighborhood_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """50 neighbourhood samples per vertex of the cleaned article graph (4 rounds, seed 42)."""
    _, kept = graph.clean_graph(_materialized_edges(spark, tables_dir))
    return sampling.sample_neighborhoods(kept)


def article_graph_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the article graph job on the tables: edges and topic labels are written as text.

    Returns the written edge list read back.
    """
    out = scratch_path(spark, "article-graph")
    result = jobs.article_graph_job(
        pages=_pages(spark, tables_dir), redirects=redirects_table(spark, tables_dir),
        pagelinks=pagelinks_table(spark, tables_dir), out=out + "/edges",
        categorylinks=categorylinks_table(spark, tables_dir), topics_out=out + "/topics",
    )
    return read_edge_list(spark, result.paths["edges"])


def article_topics_written(spark: SparkSession, path: str) -> DataFrame:
    """Read ``page_id<TAB>category`` topic lines back."""
    parts = F.split("value", "\t", 2)
    return spark.read.text(path).select(parts[0].cast("bigint").alias("page_id"), parts[1].alias("category"))


LABELLED_PAGES_SQL = f"""
WITH d AS ({ARTICLE_GRAPH_DEGREES_SQL}), t AS ({ARTICLE_TOPICS_SQL})
SELECT id AS page_id, (SELECT min(title) FROM en_page p WHERE p.page_id = d.id) AS title,
       coalesce((SELECT list_sort(list(DISTINCT category)) FROM t WHERE t.page_id = d.id), []) AS topics
FROM d WHERE in_degree > 0 AND out_degree > 0 AND out_rate <= 20
"""


def labelled_article_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned article graph as numbered nodes with titles and topics, and edges between the
    numbers; returns the nodes."""
    pages = _pages(spark, tables_dir)
    topics = links.article_topics(pages, categorylinks_table(spark, tables_dir))
    return jobs.labelled_graph_job(_materialized_edges(spark, tables_dir), pages, topics,
                                   scratch_path(spark, "labelled-graph")).output


def article_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of every article by the links that lead to it, to find central ones."""
    return graph.link_importance(_materialized_edges(spark, tables_dir))


REDIRECT_FINAL_TARGETS_SQL = """
WITH RECURSIVE s AS (SELECT DISTINCT page_id FROM fr_page WHERE ns = 0 AND is_redirect > 0),
t AS (SELECT title, min(page_id) AS page_id, arg_min(is_redirect, page_id) AS is_redirect FROM fr_page WHERE ns = 0 GROUP BY title),
hop AS (SELECT r.page_id, min(t.page_id) AS target, arg_min(t.is_redirect, t.page_id) > 0 AS onward
        FROM fr_redirect r JOIN t USING (title) WHERE r.ns = 0 GROUP BY r.page_id),
walk AS (
  SELECT s.page_id, h.target, h.onward, 1 AS hops FROM s LEFT JOIN hop h USING (page_id)
  UNION ALL
  SELECT w.page_id, h.target, h.onward, w.hops + 1 FROM walk w LEFT JOIN hop h ON h.page_id = w.target
  WHERE w.onward AND w.hops <= (SELECT count(*) FROM s)
),
last AS (SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY hops DESC) = 1)
SELECT page_id, CASE WHEN target IS NULL THEN 'broken' WHEN onward THEN 'loop' ELSE 'article' END AS outcome,
       CASE WHEN NOT onward THEN target END AS final_id, CASE WHEN NOT onward THEN CAST(hops AS BIGINT) END AS hops
FROM last
"""


def redirect_final_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article where every redirect's chain ends, with loops and dead ends, for repair."""
    return links.final_targets(redirects_table(spark, tables_dir, "fr_redirect"), pages_table(spark, tables_dir, "fr_page"))


_THIRD_WIKI = {"exact": ARTICLE_EDGES_SQL.replace("en_", "fr_"), "stripped": ARTICLE_GRAPH_STRIPPED_SQL.replace("en_", "fr_")}
LOSSY_GRAPH_AUDIT_JOB_SQL = f"""
SELECT src, dst, CAST(sum(x) AS BIGINT) AS n_exact, CAST(sum(y) AS BIGINT) AS n_stripped
FROM (SELECT src, dst, 1 AS x, 0 AS y FROM ({_THIRD_WIKI['exact']})
      UNION ALL SELECT src, dst, 0, 1 FROM ({_THIRD_WIKI['stripped']}))
GROUP BY src, dst HAVING sum(x) <> sum(y)
"""


def lossy_graph_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges of the third wiki that stripped titles get wrong, to correct edge lists that were built with them."""
    exact, stripped = (links.article_graph(
        pagelinks_table(spark, tables_dir, "fr_pagelink"), pages_table(spark, tables_dir, "fr_page"),
        redirects_table(spark, tables_dir, "fr_redirect"), mode) for mode in ("exact", "stripped"))
    return graph.edge_differences(exact, stripped).toDF("src", "dst", "n_exact", "n_stripped")


TOPIC_SUGGESTIONS_JOB_SQL = f"""
WITH t AS (SELECT DISTINCT page_id, category FROM ({ARTICLE_TOPICS_SQL})),
e AS (SELECT src, dst FROM ({ARTICLE_EDGES_SQL}) WHERE src <> dst),
n AS (SELECT src AS page_id, dst AS other FROM e UNION SELECT dst, src FROM e),
w AS (SELECT * FROM n WHERE page_id IN (SELECT page_id FROM en_page WHERE ns = 0 AND is_redirect = 0)
      AND page_id NOT IN (SELECT page_id FROM t)),
c AS (SELECT w.page_id, category, count(*) AS n_with FROM w JOIN t ON t.page_id = other GROUP BY ALL),
a AS (SELECT page_id, count(*) AS n_labelled FROM w WHERE other IN (SELECT page_id FROM t) GROUP BY page_id)
SELECT page_id, category, n_with, n_labelled FROM c JOIN a USING (page_id)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY n_with DESC, category) = 1
"""


def topic_suggestions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A project topic for every unlabelled article with labelled neighbours, also written as text lines."""
    return jobs.topic_suggestions_job(_pages(spark, tables_dir), article_edges(spark, tables_dir),
                                      article_topics(spark, tables_dir), scratch_path(spark, "topic-suggestions")).output
