import pytest

from linkrec.operators import languages
from linkrec.plans import jobs
from tests.fixtures import PAGE_SCHEMA, PAGES, frame

RIGHT = [(101, 0, "Альфа", False), (102, 0, "Бета", True), (103, 0, "Гамма_(х)", False), (110, 0, "Y2K", False)]
ITEMS = [
    ("Q1", {"enwiki": "Alpha", "ukwiki": "Альфа"}),
    ("Q2", {"enwiki": "Beta", "ukwiki": "Бета"}),
    ("Q4", {"enwiki": "Y2K", "ukwiki": "Y2K"}),
    ("Q5", {"enwiki": "Solo"}),
    ("Q6", {}),
    ("Q7", None),
    ("Q8", {"enwiki": None, "ukwiki": "Альфа"}),
    ("Q3", {"enwiki": "Gamma (x)", "ukwiki": "Гамма (х)"}),
    ("Q9", {"enwiki": "Gamma x", "ukwiki": "Гамма х"}),
]


@pytest.fixture(scope="module")
def inputs(spark):
    return (frame(spark, PAGES, PAGE_SCHEMA), frame(spark, RIGHT, PAGE_SCHEMA),
            spark.createDataFrame(ITEMS, "entity_id string, sitelinks map<string,string>"))


def test_pairs_mapping_and_unmatched(inputs):
    left, right, items = inputs
    pairs = languages.title_pairs(items)
    assert sorted(r.entity_id for r in pairs.collect()) == ["Q1", "Q2", "Q3", "Q9"]
    mapped = sorted((r.left_id, r.right_id) for r in languages.map_languages(pairs, left, right).collect())
    assert mapped == [(1, 101), (3, 103)]
    assert [r.entity_id for r in languages.unmatched_titles(pairs, right).orderBy("entity_id").collect()] == ["Q2", "Q9"]
    stripped = sorted(tuple(r) for r in languages.map_languages(pairs, left, right, "stripped").collect())
    # Gamma_(x) strips to Gamma_x, which only the non-redirect article 3 carries.
    assert stripped == [("Q1", 1, 101), ("Q3", 3, 103), ("Q9", 3, 103)]


def test_site_names_must_end_in_wiki(inputs):
    left, right, items = inputs
    with pytest.raises(ValueError, match="wiki"):
        jobs.language_mapping_job(left, right, items, None, left_site="enwikiquote2")
    result = jobs.language_mapping_job(left, right, items, None)
    assert {r.name: r.n for r in result.counts.collect()} == {"title_pairs": 4, "target_articles": 3}


def test_unmatched_in_stripped_mode(inputs):
    left, right, items = inputs
    pairs = languages.title_pairs(items)
    # Гамма х strips to the same key as the article Гамма_(х), so it is matched there.
    got = [r.entity_id for r in languages.unmatched_titles(pairs, right, title_mode="stripped").orderBy("entity_id").collect()]
    assert got == ["Q2"]


def test_carried_histories_keep_their_order(spark):
    positions = spark.createDataFrame([(1, 10, 1), (1, 11, 2), (1, 12, 3), (1, 13, 4), (2, 12, 1), (3, 10, 1)],
                                      "user_id bigint, page_id bigint, position int")
    # 10 and 13 share a partner; 11 has two, one of them twice; 12 has none.
    mapping = spark.createDataFrame([(10, 7), (11, 9), (11, 8), (11, 8), (13, 7), (99, 1)], "left_id bigint, right_id bigint")
    got = sorted(tuple(r) for r in languages.carry_histories(positions, mapping).collect())
    assert got == [(1, [7, 8, 9], 1), (3, [7], 0)]
    assert languages.carry_histories(positions, mapping.where("false")).isEmpty()
