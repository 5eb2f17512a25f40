"""Cross-language article mapping through Wikidata sitelinks.

Entities carry ``entity_id`` and ``sitelinks``, a map from site name (``enwiki``) to either a
title string or a struct with a ``title`` field. A pair of titles is usable when both are
non-empty and neither holds a decimal digit; each side is then matched to a non-redirect
article of its wiki by title (redirects are not followed).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrec.functions.random import uniform
from linkrec.functions.titles import (
    STRIPPED_SITELINK_CHARS,
    check_mode,
    clean_title,
    is_valid_title,
    stripped_title,
)
from linkrec.operators.links import non_redirect_articles
from linkrec.operators.similar_sets import character_runs, similar_sets
from linkrec.operators.skew import frequent_values, split_hot_join


def check_site(site: str) -> str:
    if not isinstance(site, str) or not site.endswith("wiki"):
        raise ValueError(f"site name must end in 'wiki', got {site!r}")
    return site


def sitelink_title(items: DataFrame, site: str) -> Column:
    """The raw title of ``site`` in the ``sitelinks`` map; null when the map or key is missing."""
    value = F.try_element_at(F.col("sitelinks"), F.lit(site))
    vtype = items.schema["sitelinks"].dataType.valueType
    return value["title"] if isinstance(vtype, T.StructType) else value


def sitelink_rows(items: DataFrame, title_mode: str = "exact") -> DataFrame:
    """``entity_id, site, clean_title``: one row per sitelink, titles in page-table form."""
    vtype = items.schema["sitelinks"].dataType.valueType
    title = F.col("value")["title"] if isinstance(vtype, T.StructType) else F.col("value")
    return items.select("entity_id", F.explode("sitelinks").alias("site", "value")).select(
        "entity_id", "site", clean_title(title, title_mode).alias("clean_title"))


def title_pairs(items: DataFrame, left_site: str = "enwiki", right_site: str = "ukwiki",
                drop_digits: bool = True) -> DataFrame:
    """``entity_id, left_title, right_title`` for entities with usable titles on both sites."""
    check_site(left_site)
    check_site(right_site)
    raw = items.select(
        "entity_id",
        sitelink_title(items, left_site).alias("raw_left"),
        sitelink_title(items, right_site).alias("raw_right"),
    ).select("entity_id", "raw_left", "raw_right",
             clean_title("raw_left").alias("left_title"), clean_title("raw_right").alias("right_title"))
    keep = (F.col("left_title") != "") & (F.col("right_title") != "")
    if drop_digits:
        keep = keep & is_valid_title("raw_left") & is_valid_title("raw_right")
    return raw.where(keep).select("entity_id", "left_title", "right_title")


def missing_translations(pages: DataFrame, edges: DataFrame, items: DataFrame, left_site: str = "enwiki",
                         right_site: str = "ukwiki") -> DataFrame:
    """``page_id, title, n_linking``: non-redirect articles without a title on the right site, and how many
    other articles link to each."""
    both = title_pairs(items, left_site, right_site, drop_digits=False)
    missing = non_redirect_articles(pages).join(both.select(F.col("left_title").alias("title")), "title", "left_anti")
    links = edges.where("src <> dst").distinct().groupBy(F.col("dst").alias("page_id")).agg(
        F.count(F.lit(1)).alias("n_linking"))
    return missing.join(links, "page_id", "left").select("page_id", "title", F.coalesce("n_linking", F.lit(0)).alias("n_linking"))


def _sitelink_key(c: Column, title_mode: str) -> Column:
    if title_mode == "exact":
        return c
    return F.nullif(F.translate(c, STRIPPED_SITELINK_CHARS, ""), F.lit(""))


def map_languages(pairs: DataFrame, left_pages: DataFrame, right_pages: DataFrame,
                  title_mode: str = "exact") -> DataFrame:
    """``entity_id, left_id, right_id`` for each pair matching a non-redirect article on both sides.

    In stripped mode apostrophes, parentheses and commas are dropped from the sitelink titles
    (and backslashes too on the page side); collisions give several rows per entity.
    """
    check_mode(title_mode)
    page_key = (lambda c: c) if title_mode == "exact" else stripped_title
    left = non_redirect_articles(left_pages).select(page_key(F.col("title")).alias("lk"), F.col("page_id").alias("left_id"))
    right = non_redirect_articles(right_pages).select(page_key(F.col("title")).alias("rk"), F.col("page_id").alias("right_id"))
    keyed = pairs.select("entity_id", _sitelink_key(F.col("left_title"), title_mode).alias("lk"),
                         _sitelink_key(F.col("right_title"), title_mode).alias("rk"))
    return keyed.join(left, "lk").join(right, "rk").select("entity_id", "left_id", "right_id")


def unmatched_titles(pairs: DataFrame, right_pages: DataFrame, fraction: float | None = None, seed: int = 42,
                     title_mode: str = "exact") -> DataFrame:
    """Pairs whose right title names no non-redirect article of the right wiki.

    With ``fraction`` each unmatched row is kept independently with that probability, by a
    seeded hash of its entity id, for manual inspection. ``title_mode="stripped"`` compares
    the stripped forms, as the stripped mapping does.
    """
    check_mode(title_mode)
    page_key = F.col("title") if title_mode == "exact" else stripped_title("title")
    targets = non_redirect_articles(right_pages).select(page_key.alias("rk")).where(F.col("rk").isNotNull())
    keyed = pairs.withColumn("rk", _sitelink_key(F.col("right_title"), title_mode))
    out = keyed.join(targets, "rk", "left_anti").select("entity_id", "left_title", "right_title")
    if fraction is not None:
        out = out.where(uniform(seed, F.col("entity_id")) < fraction)
    return out


def similar_articles(items: DataFrame, pages: DataFrame, site: str, percent: int = 60) -> DataFrame:
    """``entity_id, title, page_id, similarity``: likely articles for entity titles that no article carries.

    Titles are compared in stripped form by their runs of three characters: similarity is the share of runs that
    both have among those that either has, and all pairs of at least ``percent`` / 100 are returned. Titles that
    differ in nothing but apostrophes, parentheses, commas and backslashes have similarity 1.
    """
    articles = non_redirect_articles(pages)
    title = clean_title(sitelink_title(items, check_site(site)))
    named = items.select("entity_id", title.alias("title")).where("title <> ''").distinct()
    unmatched = named.join(articles.select("title"), "title", "left_anti")
    form = lambda c: F.coalesce(stripped_title(c), F.lit(""))
    # Each stripped form is compared once, however many entities or articles share it.
    wanted, known = unmatched.withColumn("id", form("title")), articles.select("page_id", form("title").alias("id"))
    sets = [df.select("id").distinct().withColumn("members", character_runs("id")) for df in (wanted, known)]
    found = similar_sets(*sets, percent)
    return found.join(wanted.withColumnRenamed("id", "left_id"), "left_id").join(
        known.withColumnRenamed("id", "right_id"), "right_id").select("entity_id", "title", "page_id", "similarity").distinct()


def carry_histories(positions: DataFrame, mapping: DataFrame) -> DataFrame:
    """``user_id, page_ids, n_unmapped``: edit histories in terms of the right wiki's articles.

    ``positions`` has ``user_id, page_id, position``; ``mapping`` has ``left_id, right_id`` and may repeat pairs. An
    article stands where the first page paired with it stood, those of one page in the order of their ids.
    Editors without a mapped page have no row.
    """
    partners = mapping.groupBy(F.col("left_id").alias("page_id")).agg(F.sort_array(F.collect_set("right_id")).alias("right_ids"))
    met = split_hot_join(positions.select("user_id", "page_id", "position"), partners, "page_id", "left",
                         frequent_values(positions, "page_id"))
    in_order = F.sort_array(F.collect_list(F.when(F.col("right_ids").isNotNull(), F.struct("position", "right_ids"))))
    carried = met.groupBy("user_id").agg(F.array_distinct(F.flatten(in_order["right_ids"])).alias("page_ids"),
                                         F.count_if(F.col("right_ids").isNull()).alias("n_unmapped"))
    return carried.where(F.size("page_ids") > 0)
