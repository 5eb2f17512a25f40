from linkrec.operators.topics import suggest_topics


def _suggest(spark, articles, edges, topics):
    found = suggest_topics(spark.createDataFrame([(a,) for a in articles], "page_id bigint"),
                           spark.createDataFrame(edges, "src bigint, dst bigint"),
                           spark.createDataFrame(topics, "page_id bigint, category string"))
    return sorted(tuple(r) for r in found.collect())


def test_each_neighbour_counts_once_per_topic(spark):
    edges = [(1, 10), (1, 10), (10, 1), (11, 1), (12, 1), (1, 1), (2, 13), (3, 2), (10, 11)]
    topics = [(10, "b"), (10, "b"), (11, "b"), (11, "a"), (12, "a"), (10, None)]
    # Page 1 ties between a and b; 2 and 3 have no labelled neighbour; 10 has a topic.
    assert _suggest(spark, [1, 1, 2, 3, 10], edges, topics) == [(1, "a", 2, 3)]
    assert _suggest(spark, [1, 1, 2, 3, 10], [(b, a) for a, b in edges], topics) == [(1, "a", 2, 3)]


def test_a_hub_and_empty_tables(spark):
    edges = [(i, 1000) for i in range(300)] + [(5, 1001), (5, 1002)]
    topics = [(1000, "hub"), (1001, "rare"), (1002, "rare")]
    want = [(i, "rare", 2, 3) if i == 5 else (i, "hub", 1, 1) for i in range(300)]
    assert _suggest(spark, range(300), edges, topics) == want
    assert _suggest(spark, [], edges, topics) == _suggest(spark, [1], [], topics) == _suggest(spark, [1], edges, []) == []
