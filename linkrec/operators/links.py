"""Article link graph: page selection, redirect resolution and topic labels.

Inputs are typed frames: pages ``page_id, ns, title, is_redirect (boolean)``, redirects
``page_id, ns, title`` (the target's namespace and title), links ``src, ns, title, src_ns``
and category links ``page_id, category``.

Every join is an equi-join on a title or an id and leaves the physical strategy to Spark:
the title index is unique per title in exact mode, so the very skewed link side (one
article may be the target of a large share of all links) is split by adaptive skew-join
handling or joined against a broadcast index when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrec.functions.titles import check_mode, stripped_title, title_key
from linkrec.operators.skew import DEFAULT_SUPPORT, frequent_values, split_hot_join
from linkrec.session import checkpoint_root

ARTICLE_NS = 0
TALK_NS = 1


def select_pages(pages: DataFrame, ns: int = ARTICLE_NS, redirects: bool = True) -> DataFrame:
    """Pages of one namespace; ``redirects=False`` keeps only pages that are not redirects."""
    df = pages.where(F.col("ns") == ns)
    if not redirects:
        df = df.where(~F.col("is_redirect"))
    return df


def article_pages(pages: DataFrame) -> DataFrame:
    """Articles (namespace 0), redirects included: ``page_id, title, is_redirect``."""
    return select_pages(pages, ARTICLE_NS).select("page_id", "title", "is_redirect")


def talk_pages(pages: DataFrame) -> DataFrame:
    """Talk pages (namespace 1): ``page_id, title``."""
    return select_pages(pages, TALK_NS).select("page_id", "title")


def non_redirect_articles(pages: DataFrame) -> DataFrame:
    """Articles that are not redirects: ``page_id, title``."""
    return select_pages(pages, ARTICLE_NS, redirects=False).select("page_id", "title")


def article_links(pagelinks: DataFrame) -> DataFrame:
    """Links from an article to an article title: ``src, title``."""
    return pagelinks.where((F.col("ns") == ARTICLE_NS) & (F.col("src_ns") == ARTICLE_NS)).select("src", "title")


def project_categories(categorylinks: DataFrame, prefix: str = "WikiProject", suffix: str = "articles") -> DataFrame:
    """Category links whose name starts with ``prefix`` and ends with ``suffix``, case-sensitively."""
    c = F.col("category")
    return categorylinks.where(c.startswith(prefix) & c.endswith(suffix)).select("page_id", "category")


def resolve_redirects(redirects: DataFrame, pages: DataFrame, title_mode: str = "exact") -> DataFrame:
    """``page_id, target_id``: each namespace-0 redirect matched by title to an article.

    One hop only: a target that is itself a redirect is not followed, and a target that
    does not exist gives no row. In stripped mode a target matches every article with the
    same stripped title.
    """
    check_mode(title_mode)
    targets = select_pages(pages, ARTICLE_NS).select(
        title_key("title", title_mode).alias("key"), F.col("page_id").alias("target_id"))
    reds = redirects.where(F.col("ns") == ARTICLE_NS).select("page_id", title_key("title", title_mode).alias("key"))
    return reds.join(targets, "key").select("page_id", "target_id")


def final_targets(redirects: DataFrame, pages: DataFrame) -> DataFrame:
    """``page_id, outcome, final_id, hops``: where the chain of every redirect article ends.

    ``outcome`` is ``article`` if the chain reaches an article that is no redirect, then ``final_id`` names it and
    ``hops`` counts the redirects on the way; ``broken`` if a redirect on the way leads to no page; and ``loop``
    if the chain never ends. If several pages carry a title, the smallest id counts.

    Every redirect first points at its direct target. In each round it takes over where its target points,
    so the part of a chain that is covered doubles: a chain of a million redirects takes twenty rounds.
    When a round settles no redirect, the rest run in loops.
    """
    checkpoint_root(pages.sparkSession)
    articles = select_pages(pages, ARTICLE_NS)
    sources = articles.where("is_redirect").select("page_id").distinct()
    targets = articles.groupBy("title").agg(F.min(F.struct("page_id", "is_redirect")).alias("t"))
    direct = redirects.where(F.col("ns") == ARTICLE_NS).join(targets, "title").groupBy("page_id").agg(F.min("t").alias("t"))
    done = F.when(F.col("t").isNull(), "broken").when(~F.col("t.is_redirect"), "article")
    chains = sources.join(direct, "page_id", "left").select(
        "page_id", done.alias("outcome"), F.col("t.page_id").alias("to"), F.lit(1).cast("bigint").alias("hops")).checkpoint()
    settled, waiting = chains.where("outcome IS NOT NULL"), chains.where("outcome IS NULL")
    n_waiting = waiting.count()
    while n_waiting:
        ahead = chains.select(F.col("page_id").alias("to"), F.struct("outcome", "to", "hops").alias("next"))
        moved = waiting.select("page_id", "to", "hops").join(ahead, "to").select(
            "page_id", "next.outcome", F.col("next.to").alias("to"), (F.col("hops") + F.col("next.hops")).alias("hops"))
        chains = settled.unionByName(moved).checkpoint()
        settled, waiting = chains.where("outcome IS NOT NULL"), chains.where("outcome IS NULL")
        before, n_waiting = n_waiting, waiting.count()
        if n_waiting == before:
            break
    reached = F.col("outcome") == "article"
    return chains.select("page_id", F.coalesce("outcome", F.lit("loop")).alias("outcome"),
                         F.when(reached, F.col("to")).alias("final_id"), F.when(reached, F.col("hops")).alias("hops"))


def title_index(pages: DataFrame, redirects: DataFrame, title_mode: str = "exact") -> DataFrame:
    """``title, page_id``: the article id each title a link may name leads to.

    A non-redirect article's title gives its own id; a redirect article's title gives the id
    its redirect row resolves to (UNION ALL of both). In stripped mode ``title`` is the
    stripped key and a redirect may give several ids.
    """
    arts = select_pages(pages, ARTICLE_NS)
    direct = arts.where(~F.col("is_redirect")).select("title", "page_id")
    hops = resolve_redirects(redirects, pages, title_mode)
    redirected = (
        arts.where(F.col("is_redirect")).select("page_id", "title")
        .join(hops, "page_id")
        .select("title", F.col("target_id").alias("page_id"))
    )
    index = direct.unionByName(redirected)
    if title_mode == "stripped":
        index = index.select(stripped_title("title").alias("title"), "page_id").where(F.col("title").isNotNull())
    return index


def article_graph(pagelinks: DataFrame, pages: DataFrame, redirects: DataFrame, title_mode: str = "exact",
                  hot_support: float | None = DEFAULT_SUPPORT) -> DataFrame:
    """``src, dst``: article links with titles resolved to article ids through one redirect hop.

    ``src`` is neither checked nor resolved. Links to missing titles drop; self-loops and
    repeated edges (two titles leading to one article) stay.

    Titles linked from more than ``hot_support`` of the links are found in one pass and
    their links joined in several portions, so the most linked article does not load one
    task; ``None`` (and any streaming input) leaves the split
    to adaptive execution.
    """
    links = article_links(pagelinks).select("src", title_key("title", title_mode).alias("key"))
    index = title_index(pages, redirects, title_mode).select(F.col("title").alias("key"), F.col("page_id").alias("dst"))
    hot = None
    if hot_support is not None and not links.isStreaming:
        hot = frequent_values(links, "key", hot_support)
    return split_hot_join(links, index, "key", "inner", hot).select("src", "dst")


def article_topics(pages: DataFrame, categorylinks: DataFrame, title_mode: str = "exact",
                   prefix: str = "WikiProject", suffix: str = "articles") -> DataFrame:
    """``page_id, category``: project labels of each article's talk pages (same title, namespace 1).

    Redirect articles count and nothing is de-duplicated. In stripped mode titles pair up by
    stripped title and the category is stripped before the prefix and suffix tests.
    """
    check_mode(title_mode)
    cats = categorylinks.select(
        F.col("page_id").alias("talk_id"),
        (F.col("category") if title_mode == "exact" else stripped_title("category")).alias("category"),
    )
    labels = project_categories(cats.withColumnRenamed("talk_id", "page_id"), prefix, suffix).withColumnRenamed(
        "page_id", "talk_id")
    talks = select_pages(pages, TALK_NS).select(F.col("page_id").alias("talk_id"), title_key("title", title_mode).alias("key"))
    arts = select_pages(pages, ARTICLE_NS).select("page_id", title_key("title", title_mode).alias("key"))
    return talks.join(labels, "talk_id").join(arts, "key").select("page_id", "category")


def double_redirects(redirects: DataFrame, pages: DataFrame) -> DataFrame:
    """``page_id, middle_id, final_id``: redirects whose target article is itself a redirect.

    Links through such a chain land on the middle page, since redirects are followed one
    hop. ``final_id`` is where the middle redirect leads, null when its target is missing.
    """
    hops = resolve_redirects(redirects, pages)
    redirect_ids = select_pages(pages, ARTICLE_NS).where(F.col("is_redirect")).select(F.col("page_id").alias("middle_id"))
    chained = hops.select("page_id", F.col("target_id").alias("middle_id")).join(redirect_ids, "middle_id", "left_semi")
    onward = hops.select(F.col("page_id").alias("middle_id"), F.col("target_id").alias("final_id"))
    return chained.join(onward, "middle_id", "left").select("page_id", "middle_id", "final_id")


def orphan_articles(pagelinks: DataFrame, pages: DataFrame, redirects: DataFrame) -> DataFrame:
    """``page_id, title``: non-redirect articles that no resolved article link reaches."""
    targets = article_graph(pagelinks, pages, redirects).select(F.col("dst").alias("page_id")).distinct()
    return non_redirect_articles(pages).join(targets, "page_id", "left_anti")
