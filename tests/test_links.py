from collections import Counter

import pytest

from linkrec.functions.titles import clean_title, is_valid_title, stripped_title
from linkrec.operators import links
from tests.fixtures import (CATEGORYLINK_SCHEMA, CATEGORYLINKS, PAGE_SCHEMA, PAGELINK_SCHEMA, PAGELINKS, PAGES,
                            REDIRECT_SCHEMA, REDIRECTS, frame)


@pytest.fixture(scope="module")
def tables(spark):
    return (frame(spark, PAGES, PAGE_SCHEMA), frame(spark, REDIRECTS, REDIRECT_SCHEMA),
            frame(spark, PAGELINKS, PAGELINK_SCHEMA), frame(spark, CATEGORYLINKS, CATEGORYLINK_SCHEMA))


def edges(df):
    return Counter((r.src, r.dst) for r in df.collect())


def test_exact_graph_keeps_duplicates_self_loops_and_unknown_sources(tables):
    pages, redirects, pagelinks, _ = tables
    got = edges(links.article_graph(pagelinks, pages, redirects))
    # 1->Beta and 1->B (redirect to Beta) repeat; 2->B is a self-loop; 3->BB lands on the
    # middle redirect B (one hop only); 4 is a redirect as source; 99 is an unknown source.
    assert got == Counter({(1, 2): 2, (2, 2): 1, (2, 3): 1, (3, 4): 1, (4, 2): 1, (99, 1): 1})


def test_stripped_graph_reproduces_collisions(tables):
    pages, redirects, pagelinks, _ = tables
    got = edges(links.article_graph(pagelinks, pages, redirects, "stripped"))
    exact = edges(links.article_graph(pagelinks, pages, redirects))
    # Gamma_(x) and Gamma_x collide: the link to Gamma_(x) also reaches 3 through the
    # redirect 6, and 6 itself appears as a target.
    assert got - exact == Counter({(2, 3): 1, (2, 6): 1})
    assert exact - got == Counter()


def test_broken_and_double_redirects(tables):
    pages, redirects, _, _ = tables
    hops = {(r.page_id, r.target_id) for r in links.resolve_redirects(redirects, pages).collect()}
    assert hops == {(4, 2), (5, 4), (6, 3)}
    index = {r.title: r.page_id for r in links.title_index(pages, redirects).collect()}
    assert index == {"Alpha": 1, "Beta": 2, "Gamma_(x)": 3, "Y2K": 10, "B": 2, "BB": 4, "Gamma_x": 3}


def test_topics_come_from_talk_pages(tables):
    pages, _, _, cats = tables
    got = sorted((r.page_id, r.category) for r in links.article_topics(pages, cats).collect())
    assert got == [(1, "WikiProject_Math_articles"), (4, "WikiProject_Greek_articles"), (4, "WikiProjectarticles")]


def test_project_categories_are_case_sensitive(tables):
    *_, cats = tables
    got = sorted(r.category for r in links.project_categories(cats).collect())
    assert got == ["WikiProject_Art_articles", "WikiProject_Greek_articles", "WikiProject_Math_articles",
                   "WikiProjectarticles"]


def test_title_functions(spark):
    df = spark.createDataFrame(
        [("O'Neil,_(x)\\",), ("()",), ("Київ_2",), ("Ⅻ",), ("٣",), ("ab",), (None,)], "t string")
    got = df.select(stripped_title("t").alias("s"), clean_title("t").alias("c"), is_valid_title("t").alias("v")).collect()
    assert [r.s for r in got] == ["ONeil_x", None, "Київ_2", "Ⅻ", "٣", "ab", None]
    # Roman numerals are not decimal digits; Arabic-Indic digits are.
    assert [r.v for r in got] == [True, True, False, True, False, True, None]
    assert got[-1].c == ""
    spaced = spark.createDataFrame([("a b (c)",)], "t string")
    assert spaced.select(clean_title("t", "stripped")).first()[0] == "a_b_c"


def test_double_redirects_and_orphans(tables):
    pages, redirects, pagelinks, _ = tables
    chains = sorted(tuple(r) for r in links.double_redirects(redirects, pages).collect())
    # BB -> B -> Beta; Gamma_x -> Gamma_(x) is a plain redirect to an article.
    assert chains == [(5, 4, 2)]
    orphans = sorted(r.page_id for r in links.orphan_articles(pagelinks, pages, redirects).collect())
    assert orphans == [10]
