"""End-to-end jobs: read inputs, run the operators, write the outputs.

Every job writes with ``mode="errorifexists"`` unless told otherwise, so an existing output
is never replaced by accident, and returns a :class:`JobResult` holding the output
DataFrame, the written paths and a lazily computed ``counts`` frame (``name, n``) with the
row counts the job reports. Nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrec.operators import editors, graph, languages, links, metrics, recommend, sampling, topics, walks
from linkrec.session import checkpoint_root
from linkrec.sinks import text as sinks
from linkrec.sources import sql_dump
from linkrec.sources.edges import read_edge_list
from linkrec.sources.histories import read_histories
from linkrec.sources.revisions import read_revision_xml, read_revisions_tsv
from linkrec.sources.wikidata import read_wikidata_sitelinks
from linkrec.streaming import edge_store


@dataclass
class JobResult:
    output: DataFrame
    paths: dict[str, str] = field(default_factory=dict)
    counts: DataFrame | None = None


def count_frame(**frames: DataFrame) -> DataFrame:
    """``name, n``: the row count of each named frame, as one lazily evaluated frame."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("n")).select(F.lit(name).alias("name"), "n")
             for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_edges(edges: DataFrame, out: str, mode: str = "errorifexists") -> None:
    sinks.write_edge_list(edges, out, mode)


# Article graph -------------------------------------------------------------------------


def article_graph_job(pages: DataFrame, redirects: DataFrame, pagelinks: DataFrame, out: str,
                      categorylinks: DataFrame | None = None, topics_out: str | None = None,
                      title_mode: str = "exact", mode: str = "errorifexists") -> JobResult:
    """Write the redirect-resolved article edge list (``src<TAB>dst``) to ``out`` and, when both
    a category table and ``topics_out`` are given, the article topic labels
    (``page_id<TAB>category``)."""
    edges = links.article_graph(pagelinks, pages, redirects, title_mode)
    sinks.write_edge_list(edges, out, mode)
    paths = {"edges": out}
    if categorylinks is not None and topics_out:
        sinks.write_article_topics(links.article_topics(pages, categorylinks, title_mode), topics_out, mode)
        paths["topics"] = topics_out
    return JobResult(edges, paths)


def article_graph_job_from_dumps(spark: SparkSession, pagelinks_path: str, pages_path: str, redirects_path: str,
                                 out: str, categories_path: str | None = None, topics_out: str | None = None,
                                 title_mode: str = "exact", mode: str = "errorifexists",
                                 partitions: int | None = None,
                                 fields: Mapping[str, Mapping[str, int]] | None = None) -> JobResult:
    """The article graph job over SQL dump files. ``fields`` gives field positions, from 0, that differ
    from the readers' own, as in ``{"page": {"is_redirect": 5}}``. Parsed pages are persisted (memory and disk)
    while the outputs are written, because the title index, the redirect hop and the topic
    labels all read them."""
    at = fields or {}
    if unknown := set(at) - {"page", "redirect", "pagelinks", "categorylinks"}:
        raise ValueError(f"unknown dump tables {sorted(unknown)}")
    pages = sql_dump.read_pages(spark, pages_path, at.get("page"), partitions).persist(StorageLevel.MEMORY_AND_DISK)
    cats = sql_dump.read_categorylinks(
        spark, categories_path, at.get("categorylinks"), partitions) if categories_path else None
    try:
        return article_graph_job(
            pages, sql_dump.read_redirects(spark, redirects_path, at.get("redirect"), partitions),
            sql_dump.read_pagelinks(spark, pagelinks_path, at.get("pagelinks"), partitions), out, cats, topics_out, title_mode,
            mode)
    finally:
        pages.unpersist()


# Graph cleaning and statistics -------------------------------------------------------------


def _edges(spark: SparkSession | None, edges) -> DataFrame:
    if isinstance(edges, DataFrame):
        return edges.select("src", "dst")
    if spark is None:
        raise ValueError("a SparkSession is needed to read an edge list path")
    return read_edge_list(spark, edges)


def graph_cleaning_job(edges, output: str | None = None, max_rate: int = graph.DEFAULT_MAX_RATE,
                       spark: SparkSession | None = None, mode: str = "errorifexists") -> JobResult:
    """Clean a link graph (a frame or an edge-list path): keep edges between vertices with
    in > 0, out > 0 and out/in rate <= ``max_rate``. Counts: surviving vertices, kept edges."""
    vertices, kept = graph.clean_graph(_edges(spark, edges), max_rate)
    paths = {}
    if output:
        sinks.write_edge_list(kept, output, mode)
        paths["edges"] = output
        kept = read_edge_list(kept.sparkSession, output)
    return JobResult(kept, paths, count_frame(surviving_vertices=vertices, kept_edges=kept))


def labelled_graph_job(edges: DataFrame, pages: DataFrame, topics: DataFrame, out: str,
                       max_rate: int = graph.DEFAULT_MAX_RATE, mode: str = "errorifexists") -> JobResult:
    """Write a cleaned link graph in the form that graph-learning tools load.

    ``out/nodes`` (Parquet) has one row per surviving vertex: ``page_id, node, title, topics``, with
    ``node`` numbered from 0 without gaps. ``out/edges`` has the kept edges as ``node<TAB>node``.
    """
    vertices, kept = graph.clean_graph(edges, max_rate)
    numbers = graph.number_vertices(vertices)
    titles = pages.groupBy("page_id").agg(F.min("title").alias("title"))
    labels = topics.groupBy("page_id").agg(F.array_sort(F.collect_set("category")).alias("topics"))
    nodes = numbers.withColumnRenamed("id", "page_id").join(titles, "page_id", "left").join(labels, "page_id", "left")
    nodes.select("page_id", "node", "title", F.coalesce("topics", F.array().cast("array<string>")).alias("topics")) \
        .write.mode(mode).parquet(f"{out}/nodes")
    sinks.write_edge_list(graph.renumber_edges(kept, numbers), f"{out}/edges", mode)
    return JobResult(edges.sparkSession.read.parquet(f"{out}/nodes"), {"nodes": f"{out}/nodes", "edges": f"{out}/edges"})


def topic_suggestions_job(pages: DataFrame, edges: DataFrame, labels: DataFrame, out: str,
                          mode: str = "errorifexists") -> JobResult:
    """Suggest a topic for each unlabelled article from its neighbours' ``labels`` and write ``page_id<TAB>category``
    lines. The output also tells how many neighbours have the topic, and how many have any."""
    found = topics.suggest_topics(links.non_redirect_articles(pages), edges, labels).checkpoint()
    sinks.write_article_topics(found, out, mode)
    return JobResult(found, {"topics": out})


def article_graph_refresh_job(pages: DataFrame, redirects: DataFrame, pagelinks: DataFrame, store: str) -> JobResult:
    """Bring the article graph stored at ``store`` up to date with newer tables and list the links that changed.

    Output: ``src, dst, n_old, n_new`` for every pair whose number of edges changed. A missing store is an empty one.
    Only changes are written (:mod:`linkrec.streaming.edge_store`), so a repeated refresh writes nothing.
    """
    newer = links.article_graph(pagelinks, pages, redirects)
    return JobResult(edge_store.refresh(newer, store), {"edges": store})


def out_rate_analysis_job(edges, limit: int = 100, spark: SparkSession | None = None) -> JobResult:
    """Vertices per out/in rate for the ``limit`` highest rates, ordered by rate descending."""
    return JobResult(graph.out_rate_histogram(_edges(spark, edges), limit))


def graph_count_job(edges, spark: SparkSession | None = None) -> JobResult:
    """Distinct vertices and edges (repeats and self-loops included) of an edge list."""
    return JobResult(graph.graph_size(_edges(spark, edges)))


def neighborhood_sampling_job(edges, output: str | None = None, n_samples: int = 50, rounds: int = 4,
                              seed: int = 42, spark: SparkSession | None = None,
                              mode: str = "errorifexists") -> JobResult:
    """Neighbourhood samples per vertex; written as ``id<TAB>s1 ... sN`` lines when ``output`` is given."""
    samples = sampling.sample_neighborhoods(_edges(spark, edges), n_samples, rounds, seed)
    paths = {}
    if output:
        sinks.write_samples(samples, output, mode)
        paths["samples"] = output
    return JobResult(samples, paths)


def embedding_walks_job(edges, output: str, n_walks: int = 50, steps: int = 4, seed: int = 42,
                        spark: SparkSession | None = None, mode: str = "errorifexists") -> JobResult:
    """Write biased random walks from every vertex, one line of ids per walk, to train embeddings on."""
    paths = walks.random_walks(_edges(spark, edges), n_walks, steps, seed=seed)
    sinks.write_walks(paths, output, mode)
    return JobResult(paths, {"walks": output})


# Language mapping ------------------------------------------------------------------------


def language_mapping_job(left_pages: DataFrame, right_pages: DataFrame, items: DataFrame, output: str | None,
                         left_site: str = "enwiki", right_site: str = "ukwiki", title_mode: str = "exact",
                         mode: str = "errorifexists", unmatched_out: str | None = None) -> JobResult:
    """Map left-wiki article ids to right-wiki article ids through shared entity sitelinks.

    Writes ``left_id right_id`` lines. Counts: usable title pairs and right-wiki target articles.
    For debugging, all title pairs without a right-wiki article are written to ``unmatched_out`` as
    JSON lines.
    """
    languages.check_site(left_site)
    languages.check_site(right_site)
    pairs = languages.title_pairs(items, left_site, right_site)
    mapped = languages.map_languages(pairs, left_pages, right_pages, title_mode).select("left_id", "right_id")
    paths = {}
    if output:
        sinks.write_language_mapping(mapped, output, mode)
        paths["mapping"] = output
        ids = F.split("value", " ")
        mapped = items.sparkSession.read.text(output).select(
            ids[0].cast("bigint").alias("left_id"), ids[1].cast("bigint").alias("right_id"))
    if unmatched_out:
        languages.unmatched_titles(pairs, right_pages, title_mode=title_mode).write.mode(mode).json(unmatched_out)
        paths["unmatched"] = unmatched_out
    targets = links.non_redirect_articles(right_pages)
    return JobResult(mapped, paths, count_frame(title_pairs=pairs, target_articles=targets))


def language_mapping_job_from_dumps(spark: SparkSession, left_path: str, right_path: str, entities_path: str,
                                    output: str, fields: Mapping[str, int] | None = None,
                                    partitions: int | None = None, **options) -> JobResult:
    """The language mapping job over two page dumps and an entity dump. ``fields`` gives positions, from 0,
    that differ from the page reader's own, as in ``{"is_redirect": 5}``."""
    return language_mapping_job(
        sql_dump.read_pages(spark, left_path, fields, partitions),
        sql_dump.read_pages(spark, right_path, fields, partitions),
        read_wikidata_sitelinks(spark, entities_path), output, **options)


def wikidata_flatten_job(spark: SparkSession, dump_path: str, output: str, mode: str = "errorifexists") -> JobResult:
    """Flatten a Wikidata JSON dump into one ``{site: title}`` JSON line per entity with sitelinks.

    Output rows: ``entity_id, site, title``, one per sitelink.
    """
    entities = read_wikidata_sitelinks(spark, dump_path).where(F.size("sitelinks") > 0)
    sinks.write_flat_sitelinks(entities, output, mode)
    rows = entities.select("entity_id", F.explode("sitelinks").alias("site", "title"))
    return JobResult(rows, {"sitelinks": output})


# Edit histories ----------------------------------------------------------------------------


def revision_xml_to_tsv_job(spark: SparkSession, xml_path: str, output: str, mode: str = "errorifexists",
                            compression: str | None = None) -> JobResult:
    """Convert page history XML (many files, compressed or not) into revision TSV lines.

    Output rows are the written values: text with tabs and line breaks turned into spaces,
    ``ts`` as epoch seconds.
    """
    revs = read_revision_xml(spark, xml_path)
    sinks.write_revisions_tsv(revs, output, mode, compression)

    def clean(c):
        return F.regexp_replace(F.col(c), "[\t\n\r]", " ")

    rows = revs.select("user_id", clean("user_name").alias("user_name"), "page_id",
                       clean("page_title").alias("page_title"), "minor", clean("comment").alias("comment"),
                       "bytes", F.unix_seconds("ts").alias("ts"))
    return JobResult(rows, {"revisions": output})


def edit_history_job(revisions: DataFrame, output: str, min_date=editors.DEFAULT_MIN_DATE,
                     min_bytes: int = editors.DEFAULT_MIN_BYTES, minor: bool = False,
                     max_pages: int = editors.DEFAULT_MAX_PAGES, unique: bool = False,
                     max_repeats: int = editors.DEFAULT_MAX_REPEATS, mode: str = "errorifexists") -> JobResult:
    """Write each human editor's distinct pages in first-edit order as JSON lines
    (``userId``, ``pageIds``). Counts: kept revisions and heavy editors.

    ``unique`` keeps only editors who name each page by one title and repeat at most
    ``max_repeats`` edits.
    """
    if not output:
        raise ValueError("edit_history_job needs an output path")
    edits = editors.page_edits(editors.filter_revisions(revisions, min_date, min_bytes, minor))
    if unique:
        histories = editors.unique_histories_of(edits, max_pages, max_repeats)
    else:
        histories = editors.edit_histories(edits, max_pages)
    sinks.write_histories(histories, output, mode)
    kept = edits.agg(F.coalesce(F.sum("n_edits"), F.lit(0)).alias("n")).select(F.lit("kept_revisions").alias("name"), "n")
    counts = kept.unionByName(count_frame(heavy_editors=editors.heavy_editors(edits, max_pages)))
    return JobResult(read_histories(revisions.sparkSession, output), {"histories": output}, counts)


def second_wiki_histories_job(revisions: DataFrame, left_pages: DataFrame, right_pages: DataFrame, items: DataFrame,
                              output: str, left_site: str = "enwiki", right_site: str = "ukwiki",
                              mode: str = "errorifexists") -> JobResult:
    """Carry the left wiki's edit histories over to the right wiki's articles and write them as the recommender
    reads them. The output also has ``n_unmapped``, each editor's pages without a partner."""
    pairs = languages.title_pairs(items, left_site, right_site)
    mapping = languages.map_languages(pairs, left_pages, right_pages)
    positions = editors.edit_history_positions(editors.filter_revisions(revisions, distinct=False))
    carried = languages.carry_histories(positions, mapping).checkpoint()
    sinks.write_histories(carried, output, mode)
    return JobResult(carried, {"histories": output})


def edit_history_job_from_tsv(spark: SparkSession, revisions_path: str, output: str, **options) -> JobResult:
    """The edit history job over revision TSV files."""
    return edit_history_job(read_revisions_tsv(spark, revisions_path), output, **options)


# Recommender -------------------------------------------------------------------------------


def recommender_job(spark: SparkSession, histories_path: str, rank: int = 10, max_iter: int = 10,
                    reg_param: float = 0.1, alpha: float = 1.0, test_fraction: float = 0.1, seed: int = 42,
                    k: int = 100, ks=(50, 100), factors_out: str | None = None,
                    mode: str = "errorifexists") -> JobResult:
    """Train implicit ALS on stored histories and report ranking metrics on held-out pairs.

    Output: ``metric, value`` for precision at each k, MAP, recall and NDCG at each k. With
    ``factors_out`` the user and item factors are written as ``id f1 ... fN`` lines under
    ``factors_out/users`` and ``factors_out/items``.
    """
    checkpoint_root(spark)
    split = recommend.split_interactions(recommend.interactions(read_histories(spark, histories_path)),
                                         test_fraction, seed).checkpoint()
    train = split.where(~F.col("is_test"))
    test = split.where(F.col("is_test"))
    recommend.check_int_ids(split)
    model = recommend.fit_als(train, rank, max_iter, reg_param, alpha, seed)
    recs = recommend.recommend(model, test, k)
    paths = {}
    if factors_out:
        sinks.write_factors(model.userFactors, f"{factors_out}/users", mode)
        sinks.write_factors(model.itemFactors, f"{factors_out}/items", mode)
        paths = {"user_factors": f"{factors_out}/users", "item_factors": f"{factors_out}/items"}
    return JobResult(metrics.ranking_metrics(recommend.ranking_inputs(recs, test), ks), paths)
