"""Similar sets against a comparison of all pairs, on made-up sets and titles."""

import random

import pytest
from pyspark.sql import functions as F

from linkrec.operators.similar_sets import candidate_pairs, character_runs, similar_sets


@pytest.mark.parametrize("percent", [25, 60, 90])
def test_all_pairs_of_all_sizes_are_found(spark, percent):
    draw, words = random.Random(percent), [f"w{i}" for i in range(400)]
    kinds = [draw.sample(words, n) for n in (1, 2, 3, 4, 6, 9, 13, 15, 20, 24, 40, 52, 60, 85) for _ in range(2)]

    def near(kind):
        left_out = {m for m in kind if draw.random() < (100 - percent) / 250}
        return sorted((set(kind) - left_out) | set(draw.sample(words, len(left_out)))) or kind[:1]

    sides = [[(i, near(kinds[i % len(kinds)])) for i in range(140)] + [(999, [])] for _ in range(2)]
    frames = [spark.createDataFrame(rows, "id bigint, members array<string>") for rows in sides]
    found = {(r.left_id, r.right_id): r.similarity for r in similar_sets(*frames, percent).collect()}
    exact = {(i, j): len(set(x) & set(y)) / len(set(x) | set(y)) for i, x in sides[0] for j, y in sides[1] if x and y}
    assert found == {pair: s for pair, s in exact.items() if 100 * s >= percent - 1e-9}
    assert len(found) > 100


def test_few_unlike_titles_are_compared(spark):
    """Many made-up titles from few syllables share runs of characters by chance, but hardly any three rare ones."""
    draw = random.Random(1)
    title = lambda: "".join(draw.choice("bdfgklmnprst") + draw.choice("aeiou") for _ in range(6))
    sides = [spark.createDataFrame([(t,) for t in {title() for _ in range(n)}], "id string").withColumn(
        "members", character_runs(F.col("id"))) for n in (500, 5000)]
    assert candidate_pairs(*sides, 60).count() < 500
