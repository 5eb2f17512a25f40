"""The best documents for every query text, by weighted terms, with the Best Position Algorithm.

A term is a run of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case. Over all
documents with at least one term, ``N`` in number with ``L`` terms in total, a term that ``df`` of them hold
weighs ``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``. A document of ``n`` terms that holds it ``tf``
times gains the impact ``w * (10**9 * tf // (1000 * tf + 8 * m))``, where
``m = 10 + 90 * n * N // L`` grows with the document's length. Its score is the sum over the query's terms,
each counted once; scores are whole numbers, and equal ones are ordered by id.

The documents are read twice: once to count, once to search. In the second pass every task sorts its
documents, some thousand at a time, into one impact list per term. A query reads its lists from the top; a
document that it meets is scored at once through direct accesses to the other lists, which marks its
places there, too. No document that has not been met can gain more than the impacts at each list's first
unmarked place, so the search ends as soon as their sum is strictly below the k-th best score of the
task so far. Only each task's best documents are merged. No posting is shuffled or stored.

Queries go to the tasks in blocks of about ``BLOCK_TERMS`` terms, one run over the documents per block.
Rows that share a query id are one query with the terms of all their texts; a query id may be null. A null or
empty text has no terms. Rows of documents are ranked one by one, also if they repeat an id, and a null id
comes after others of the same score. Words are told apart by 64-bit hashes, which cannot collide for words
of one length up to eight bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrec.llm.words import ALPHANUMERIC, find_words, pieces
from linkrec.session import checkpoint_root

BLOCK_TERMS = 1 << 14
#: Impacts that a task holds for direct access, four bytes each: documents of one sorted part times terms.
TABLE_SIZE = 1 << 25
MOST_DOCUMENTS = 1 << 13


def query_terms(queries: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``query, term``: the hashes of each query's terms, once each."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in pieces(batch.column(1)):
                words = find_words(batch.column(1).slice(i, j - i), ALPHANUMERIC)
                owner = pa.array(np.repeat(np.arange(i, j), np.diff(words.first)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(owner), pa.array(words.hashes.view(np.int64))], ["query", "term"])

    rows = queries.select(F.col(id_column).alias("query"), text_column)
    return rows.mapInArrow(cut, f"query {rows.schema['query'].dataType.simpleString()}, term bigint").distinct()


def _postings(texts: pa.Array, terms: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per piece of ``texts``: its first row, the rows' lengths in terms, and row, term number and count
    wherever a row holds one of the sorted ``terms``."""
    for i, j in pieces(texts):
        words = find_words(texts.slice(i, j - i), ALPHANUMERIC)
        lengths = np.diff(words.first)
        at = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
        hit = terms[at] == words.hashes
        owner = np.repeat(np.arange(j - i), lengths)[hit]
        pairs, counts = np.unique(owner * len(terms) + at[hit], return_counts=True)
        yield i, lengths, pairs // len(terms), pairs % len(terms), counts


def corpus_counts(docs: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """``N``, ``L`` and the document frequency of each of the sorted ``terms``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total, df = 0, 0, np.zeros(len(terms), np.int64)
        for batch in batches:
            for _, lengths, _, term, _ in _postings(batch.column(0), terms):
                n, total = n + np.count_nonzero(lengths), total + int(lengths.sum())
                df += np.bincount(term, minlength=len(terms))
        some = np.flatnonzero(df)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(some, [-2, -1])), pa.array(np.append(df[some], [n, total]))], ["term", "n"])

    rows = docs.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    found = rows.toArrow()  # at most two rows more than terms
    term, n = found["term"].to_numpy(), found["n"].to_numpy()
    df = np.zeros(len(terms) + 2, np.int64)
    df[term] = n
    return int(df[-2]), int(df[-1]), df[:-2]


class ImpactLists:
    """Impact lists over some documents, numbered in the order of their ids."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, n_docs: int, n_terms: int):
        order = np.lexsort((doc, -impact, term))
        self.docs, self.impacts = doc[order], impact[order]
        self.starts = np.searchsorted(term[order], np.arange(n_terms + 1))
        self.table = np.zeros((n_terms, n_docs), np.int32)
        self.table[term, doc] = impact

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and scores of the ``k`` documents with the highest scores above 0, best first.

        Documents below ``floor`` may be missing.
        """
        place, end = self.starts[terms].copy(), self.starts[terms + 1]
        seen = np.zeros(self.table.shape[1], bool)
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        depth = k
        while True:
            left = np.flatnonzero(place < end)
            limit = int((weights[left] * self.impacts[place[left]]).sum())
            if limit == 0 or limit < floor or (len(docs) == k and limit < scores[-1]):
                return docs, scores
            # Sorted access: the next places of every list; direct access: the documents' other impacts.
            met = np.unique(np.concatenate([self.docs[p:min(p + depth, e)] for p, e in zip(place[left], end[left])]))
            met = met[~seen[met]]
            seen[met] = True
            gained = weights @ self.table[np.ix_(terms, met)].astype(np.int64)
            docs, scores = np.concatenate([docs, met[gained > 0]]), np.concatenate([scores, gained[gained > 0]])
            order = np.lexsort((docs, -scores))[:k]
            docs, scores = docs[order], scores[order]
            for i in left:  # on to the first place whose document has not been met
                p, e = place[i], end[i]
                while p < e:
                    new = np.flatnonzero(~seen[self.docs[p:min(p + 2 * depth, e)]])
                    if len(new):
                        p += new[0]
                        break
                    p = min(p + 2 * depth, e)
                place[i] = p
            depth *= 2


def _search_block(docs: DataFrame, block: pa.Table, schema: str, k: int) -> DataFrame:
    """``query, doc_id, score``: each task's ``k`` best documents for the queries of ``block``, and the task."""
    terms, number = np.unique(block["term"].to_numpy().view(np.uint64), return_inverse=True)
    n, total, df = corpus_counts(docs, terms)
    weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * d + 1))) for d in df.tolist()], np.int64)
    ids = pc.dictionary_encode(block["query"].combine_chunks(), null_encoding="encode")
    query, names = ids.indices.to_numpy(), ids.dictionary
    order = np.argsort(query, kind="stable")
    of_query = np.split(number[order], np.cumsum(np.bincount(query, minlength=len(names)))[:-1])
    most = max(1, min(MOST_DOCUMENTS, TABLE_SIZE // len(terms)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in of_query]  # (-score, id is null, id), best first
        part: list[tuple] = []
        kind = None

        def close() -> None:
            names = pa.chunked_array([x[0] for x in part]).combine_chunks()
            rank = np.empty(len(names), np.int64)
            sorted_rows = pc.sort_indices(names, null_placement="at_end").to_numpy()
            rank[sorted_rows] = np.arange(len(names))
            starts = np.cumsum([0] + [len(x[0]) for x in part])
            doc = rank[np.concatenate([x[1] + s for x, s in zip(part, starts)])]
            lists = ImpactLists(doc, *(np.concatenate([x[i] for x in part]) for i in (2, 3)), len(names), len(terms))
            for found, wanted in zip(best, of_query):
                floor = -found[-1][0] if len(found) == k else 1
                docs, scores = lists.best(wanted, weight[wanted], k, floor)
                if len(docs):
                    ids = names.take(pa.array(sorted_rows[docs])).to_pylist()
                    found += [(-s, i is None, i) for s, i in zip(scores.tolist(), ids)]
                    found.sort(key=lambda x: x[:2] if x[1] else x)
                    del found[k:]

        for batch in batches:
            kind = batch.column(0).type
            for i in range(0, len(batch), most):
                rows = batch.slice(i, most)
                if part and sum(len(x[0]) for x in part) + len(rows) > most:
                    close()
                    part.clear()
                for at, lengths, doc, term, tf in _postings(rows.column(1), terms):
                    m = 10 + 90 * lengths[doc] * n // total if total else 10
                    part.append((rows.column(0).slice(at, len(lengths)), doc, term, 10**9 * tf // (1000 * tf + 8 * m)))
        if part:
            close()
        if kind is not None:
            flat = [(q, x[2], -x[0]) for q, found in enumerate(best) for x in found]
            yield pa.RecordBatch.from_arrays(
                [names.take(pa.array([x[0] for x in flat], pa.int64())), pa.array([x[1] for x in flat], kind),
                 pa.array([x[2] for x in flat], pa.int64())], ["query", "doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(search, schema).withColumn("task", F.spark_partition_id())


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text",
                   query_column: str = "item_id", query_text: str = "text") -> DataFrame:
    """``query, rank, doc_id, score``: each query's ``k`` best documents with a score above 0."""
    checkpoint_root(docs.sparkSession)
    terms = query_terms(queries, query_column, query_text).checkpoint()
    n_blocks = -(-max(1, terms.count()) // BLOCK_TERMS)
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kinds = terms.schema["query"].dataType.simpleString(), docs.schema["doc_id"].dataType.simpleString()
    schema = f"query {kinds[0]}, doc_id {kinds[1]}, score bigint"
    found = docs.sparkSession.createDataFrame([], schema + ", task int")
    for b in range(n_blocks):
        block = terms.where(F.pmod(F.xxhash64("query"), F.lit(n_blocks)) == b).toArrow()
        if len(block):
            found = found.unionByName(_search_block(docs, block, schema, k).checkpoint())
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    for group in (["query", F.pmod("task", F.lit(256))], ["query"]):  # first among some tasks, then among all
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= k)
    return found.select("query", "rank", "doc_id", "score")
