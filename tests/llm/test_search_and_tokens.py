"""Ranked search, hard negatives and byte-level tokens against brute force; all texts and vectors are made up."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from linkrec.llm import byte_bpe, hard_negatives, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def ranked(docs, queries, k=10):
    terms = lambda t: TERM.findall((t or "").translate(LOWER))
    counts = [(i, Counter(terms(t))) for i, t in docs]
    lengths = [sum(c.values()) for _, c in counts]
    n, total = sum(x > 0 for x in lengths), sum(lengths)
    df = Counter(w for _, c in counts for w in c)
    wanted = {}
    for q, t in queries:
        wanted.setdefault(q, set()).update(terms(t))
    out = set()
    for q, words in wanted.items():
        weight = {w: math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) for w in words}
        scored = []
        for (i, c), length in zip(counts, lengths):
            m = 10 + 90 * length * n // max(total, 1)
            score = sum(weight[w] * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in words if w in c)
            if score > 0:
                scored.append((-score, i is None, i or 0, i))
        out |= {(q, r + 1, x[3], -x[0]) for r, x in enumerate(sorted(scored)[:k])}
    return out


def test_best_documents_equal_brute_force(spark, monkeypatch):
    rng = random.Random(11)
    vocabulary = [a + b for a in "abcdefghijklmn" for b in "opqrstuÉé"]
    text = lambda n: " ".join(rng.choices(vocabulary, [1 / (i + 1) for i in range(len(vocabulary))], k=n))
    docs = [(i, text(rng.randrange(1, 80))) for i in range(700)]
    docs += [(1000 + i, docs[5][1]) for i in range(15)] + [(None, docs[5][1]), (2000, None), (2001, ""), (2002, "ao " * 5000), (5, docs[5][1])]
    queries = [(i, text(12)) for i in range(20)] + [(30, docs[5][1]), (31, None), (32, "zzz"), (33, "AO, ao!"), (None, "bo"), (0, "bo cp")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("old")).repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    want = ranked(docs, queries)
    assert {tuple(r) for r in ranked_search.best_documents(frame, asked).collect()} == want
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 60)  # several blocks of queries
    monkeypatch.setattr(ranked_search, "MOST_DOCUMENTS", 50)  # and several parts of documents in a task
    assert {tuple(r) for r in ranked_search.best_documents(frame, asked).collect()} == want
    assert ranked_search.best_documents(frame.limit(0), asked).count() == 0
    assert ranked_search.best_documents(frame, asked.limit(0)).count() == 0


def test_search_stops_before_the_end_of_its_lists():
    impact = np.concatenate([[900, 800], np.full(998, 5)])
    doc = np.tile(np.arange(1000), 2)
    lists = ranked_search.ImpactLists(doc, np.repeat([0, 1], 1000), np.tile(impact, 2), 1000, 2)
    lists.docs[40:1000] = -1  # would fail if these places were read
    docs, scores = lists.best(np.array([0, 1]), np.array([1, 2]), 2, 1)
    assert docs.tolist() == [0, 1] and scores.tolist() == [2700, 2400]


def mined(rows):
    out = set()
    rows = [(i, y, np.array(v)) for i, y, v in rows]
    for i, y, v in rows:
        if i % 10:
            continue
        scored = sorted((-int(v @ x), j, z) for j, z, x in rows if j != i)
        for s, j, _ in [x for x in scored if x[2] == y][:5]:
            near = [x for x in scored if x[2] != y and 30 * -s <= 100 * -x[0] <= 90 * -s][:10]
            out |= {(i, j, r + 1, n, -s, -t) for r, (t, n, _) in enumerate(near)}
    return out


def test_hard_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    middles = rng.integers(-60, 60, (6, 12))
    rows = [(i, int(rng.integers(0, 3)), (middles[i % 6] + rng.integers(-25, 25, 12)).tolist()) for i in range(400)]
    rows += [(1000 + i, i % 2, rows[20][2]) for i in range(30)]  # equal scores
    odd = [(500, None, [1] * 12), (510, 1, None), (520, 1, [None] * 12), (None, 1, [1] * 12), (530, 1, [1 << 40] * 12)]
    frame = spark.createDataFrame(rows + odd, "id long, label int, vector array<long>").withColumn("score", F.lit("old"))
    anchor = F.col("id") % 10 == 0
    want = mined(rows)
    assert len(want) > 1000
    for sizes in ({"block": 16}, {"block": 64, "portion": 15}, {}):
        assert {tuple(r) for r in hard_negatives.hard_negatives(frame, anchor, **sizes).collect()} == want
    assert hard_negatives.hard_negatives(frame.limit(0), anchor).count() == 0


def test_zone_maps_bound_every_score_and_the_curve_keeps_neighbours():
    rng = np.random.default_rng(5)
    cells = np.array([(a, b) for a in range(16) for b in range(16)])
    path = cells[np.argsort(hard_negatives.hilbert_keys(cells))]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()
    x, a = rng.integers(-50, 50, (40, 8)), rng.integers(-50, 50, (30, 8)).astype(float)
    scores = a @ x.T
    for edge in (scores.max(1), scores.min(1)):
        window = edge[:, None]
        anchors = hard_negatives.Anchors(np.arange(30), np.zeros(30), a, window, window)
        assert len(anchors.reaching(x.min(0), x.max(0), window)) == 30


def test_vectors_become_whole_numbers(spark):
    rows = [([0.5, -0.001],), ([float("nan"), 1.0],), ([float("inf"), None],), (None,)]
    got = spark.createDataFrame(rows, "v array<float>").select(hard_negatives.whole_numbers("v").alias("v")).collect()
    assert [r.v for r in got] == [[128, -1], [None, 256], [None, None], None]


def test_byte_tokens_equal_the_library_and_decode_to_the_text(spark, monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 500)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = byte_bpe.read_ranks(f.read())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(2)
    texts = ["", None, " ", "it's  <|endoftext|>\n\n été 12345 ▁▁ \u0000 x", "ab" * 40000, "word and " * 9000,
             *("".join(chr(rng.choice([32, 10, 101, 233, 0x4E2D, 0x1F600, 0x301]) + rng.randrange(3)) for _ in range(200)) for _ in range(50))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = docs.select("doc_id", byte_bpe.encode_text("text", path).alias("ids")).withColumn("back", byte_bpe.decode_ids("ids", path))
    for r in got.collect():
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(r.back) == text.encode()
    assert got.limit(0).count() == 0
