"""Toxicity scores by weak supervision.

1. Voters. A lexicon of word beginnings is mined from labelled texts: those far more frequent
   in toxic ones. Beginnings rather than words let a stem vote in forms never seen before. Two
   pattern voters look at capitals and exclamation marks.
2. Label model. The recorded label is one voter more, and fallible. Expectation maximisation
   estimates how often each voter fires on toxic and on clean texts; voters that fire together
   beyond what the class explains (nested stems, say) share their weight.
3. Classifier. A logistic regression on the voters' logarithmic counts is trained on the label
   model's posteriors and scores any text in one pass over it.

Training reads at most ``max_labelled`` labelled texts, chosen by a hash of their ids; the
model holds at most ``max_voters`` stems. Labels other than 0 and 1 are ignored. Texts without
a voter, the empty and null ones too, get the classifier's base score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LABELLED = 20_000
MAX_VOTERS = 300
THRESHOLD = 0.7
STEM_LENGTHS = range(3, 9)

_WORD = re.compile(r"[^\W\d_]+")
_PATTERNS = 2


@dataclass(frozen=True)
class ToxicityModel:
    stems: tuple[str, ...]
    weights: np.ndarray
    base: float


def _counter(stems: tuple[str, ...]):
    """A function from a text to the counts of its voters: the stems, then the patterns."""
    find = ahocorasick.Automaton()
    for i, s in enumerate(stems):
        find.add_word(s, (i, len(s)))
    if stems:
        find.make_automaton()

    def count(text: str | None) -> dict[int, float]:
        text = text or ""
        low = text.lower()
        hits: Counter[int] = Counter()
        for end, (i, n) in find.iter(low) if stems else ():
            if end < n or not low[end - n].isalpha():
                hits[i] += 1
        votes = {i: float(np.log1p(n)) for i, n in hits.items()}
        if text.isupper():
            votes[len(stems)] = 1.0
        if 20 * text.count("!") > len(text):
            votes[len(stems) + 1] = 1.0
        return votes

    return count


def _stem_counts(sample: DataFrame) -> DataFrame:
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            seen = {0: Counter(), 1: Counter()}
            for text, toxic in zip(frame["text"], frame["toxic"]):
                words = set(_WORD.findall((text or "").lower()))
                seen[toxic].update({w[:n] for w in words for n in STEM_LENGTHS if len(w) >= n})
            stems = list(seen[0].keys() | seen[1].keys())
            yield pd.DataFrame({"stem": stems, "clean": [seen[0][s] for s in stems], "toxic": [seen[1][s] for s in stems]})

    counts = sample.mapInPandas(count, "stem string, clean long, toxic long")
    return counts.groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def _mine_stems(sample: DataFrame, clean: int, toxic: int, most: int) -> tuple[str, ...]:
    """The stems that tell toxic texts best, without those that a more frequent stem within or
    around them makes redundant by being as pure."""
    rate = (F.col("toxic") + 0.1) / (toxic + 1), (F.col("clean") + 0.1) / (clean + 1)
    gain = F.col("toxic") * F.log(rate[0] / rate[1])
    ranked = _stem_counts(sample).where(F.col("toxic") >= 2).where(rate[0] > 4 * rate[1]).withColumn("gain", gain)
    best = ranked.orderBy(F.desc("gain"), F.desc(F.length("stem")), "stem").limit(4 * most).collect()
    chosen: list[str] = []
    counts: dict[str, tuple[int, int]] = {}
    for r in best:
        if not any((r.stem.startswith(s) or s.startswith(r.stem)) and counts[s][0] * r.toxic <= r.clean * counts[s][1]
                   for s in chosen):
            chosen.append(r.stem)
            counts[r.stem] = (r.clean, r.toxic)
    return tuple(chosen[:most])


def label_posteriors(votes: np.ndarray, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability that each text is toxic, from its voters (0/1 columns) and its recorded label.

    A voter that does not fire abstains; one more votes where all others abstain.
    """
    votes = np.column_stack([votes, ~votes.any(1), labels == 0, labels == 1]).astype(float)
    p = np.where(labels == 1, 0.95, 0.05)
    for _ in range(rounds):
        toxic, clean = p.sum(), (1 - p).sum()
        fires = np.clip([(p @ votes + 0.1) / (toxic + 1), ((1 - p) @ votes + 0.1) / (clean + 1)], 1e-4, 1 - 1e-4)
        expected = p[:, None] * fires[0] + (1 - p)[:, None] * fires[1]
        rest = (votes - expected) / np.sqrt((expected * (1 - expected)).sum(0) + 1e-9)
        shared = np.clip(rest.T @ rest, 0, 1)
        np.fill_diagonal(shared, 1)
        shared[:, -2:] = np.eye(len(shared))[:, -2:]  # the recorded label is an independent opinion
        odds = np.log(toxic / clean) + votes @ (np.log(fires[0] / fires[1]) / shared.sum(0))
        p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return p


def _fit_linear(x: np.ndarray, p: np.ndarray, penalty: float = 0.05, rounds: int = 30) -> tuple[np.ndarray, float]:
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    ridge = np.full(len(w), penalty)
    ridge[-1] = 1e-6
    for _ in range(rounds):
        q = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (q - p) + ridge * w
        step = np.linalg.solve((x * (q * (1 - q) + 1e-6)[:, None]).T @ x + np.diag(ridge), slope)
        w -= step * min(1.0, 5 / (np.abs(step).max() + 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return w[:-1], float(w[-1])


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "toxic", max_labelled: int = MAX_LABELLED, max_voters: int = MAX_VOTERS) -> ToxicityModel:
    """Fit a model on the texts that ``labels`` (id, label) covers."""
    usable = labels.select(F.col(id_column).alias("_id"), F.col(label_column).cast("int").alias("toxic")).where(
        "_id IS NOT NULL AND toxic IN (0, 1)")
    picked = usable.orderBy(F.xxhash64("_id"), "toxic").limit(max_labelled)
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("text"))
    sample = texts.join(F.broadcast(picked), "_id").select("text", "toxic").persist()
    try:
        size = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
        if len(size) < 2:
            return ToxicityModel((), np.zeros(_PATTERNS), -10.0 if 1 not in size else 10.0)
        stems = _mine_stems(sample, size[0], size[1], max_voters)

        def votes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            count = _counter(stems)
            for frame in frames:
                found = [count(t) for t in frame["text"]]
                yield pd.DataFrame({"toxic": frame["toxic"], "voters": [list(v) for v in found],
                                    "counts": [list(v.values()) for v in found]})

        table = sample.mapInPandas(votes, "toxic int, voters array<int>, counts array<double>").toPandas()
    finally:
        sample.unpersist()
    x = np.zeros((len(table), len(stems) + _PATTERNS))
    for i, (at, n) in enumerate(zip(table["voters"], table["counts"])):
        x[i, np.asarray(at, int)] = n
    posterior = label_posteriors(x > 0, table["toxic"].to_numpy())
    return ToxicityModel(stems, *_fit_linear(x, posterior))


def score(text: str | Column, model: ToxicityModel) -> Column:
    """Toxicity of a text column, from 0 to 1."""

    @F.pandas_udf("double")
    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = _counter(model.stems)
        for texts in batches:
            odds = [model.base + sum(model.weights[i] * n for i, n in count(t).items()) for t in texts]
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(odds, float), -30, 30))))

    return rate(text)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_column: str = "text",
               threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    return docs.where(score(text_column, model) < threshold)
