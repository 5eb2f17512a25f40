"""Near-duplicate links inside families of texts that are similar, but mostly not enough for a link."""

import random

from linkrec.llm.near_dedup import near_duplicates


def _families(seed: int) -> list[str]:
    """Made-up texts: variants of two long texts, about 0.7 alike, and near copies of some variants."""
    draw = random.Random(seed)

    def edited(words, n):
        places = set(draw.sample(range(len(words)), n))
        return [f"w{draw.randrange(10**9)}" if i in places else w for i, w in enumerate(words)]

    texts = []
    for _ in range(2):
        base = edited([""] * 400, 400)
        for i in range(40):
            texts.append(edited(base, 9))
            if i % 3 == 0:
                texts.append(edited(texts[-1], 8))
    draw.shuffle(texts)
    return [" ".join(t) for t in texts]


def _components(texts: list[str], size: int = 5) -> dict[int, int]:
    sets = [{tuple(w[i:i + size]) for i in range(len(w) - size + 1)} for w in map(str.split, texts)]
    component = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if 100 * len(x & y) >= 80 * len(x | y):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    return dict(enumerate(component))


def test_links_within_families_equal_brute_force(spark):
    texts = _families(5)
    want = _components(texts)
    assert len(texts) > len(set(want.values())) > len(texts) // 2
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == want
