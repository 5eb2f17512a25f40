"""Token counts of whole texts with a public tokenizer's vocabulary file.

Texts are encoded in batches of about ``BATCH_CHARS`` characters, and only lengths leave the
tasks. A longer text is split at single spaces between letters. No piece of the supported
vocabularies reaches across such a space, so the counts of the parts add up to the count of
the whole; a text without such a place is encoded in one go. A null text counts as empty.

``.model`` files are read by sentencepiece and ``.json`` files by tokenizers. No begin, end or other
special token is added; strings of special tokens inside texts are treated as the library does.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BATCH_CHARS = 1 << 18
PART_CHARS = 1 << 15

_SAFE = re.compile(r"(?<=[^\W\d_]) (?=[^\W\d_])")


def _encoder(kind: str, data: bytes) -> tuple[Callable[[list[str]], list[int]], bool]:
    """A function from texts to their token counts, and whether parts lose the space before them."""
    if kind == ".model":
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=data)
        return lambda texts: [len(x) for x in pieces.encode(texts, num_threads=1)], True
    if kind == ".json":
        from tokenizers import Tokenizer

        tokens = Tokenizer.from_str(data.decode("utf-8"))
        tokens.no_truncation()
        tokens.no_padding()
        return lambda texts: [len(x) for x in tokens.encode_batch(texts, add_special_tokens=False)], False
    raise ValueError(f"unknown kind of tokenizer file {kind!r}; .model and .json are supported")


def split_text(text: str, most: int, drop_space: bool) -> list[str]:
    """Parts of about ``most`` characters whose token counts add up to that of ``text``."""
    parts, start = [], 0
    while len(text) - start > most and (cut := _SAFE.search(text, start + most)):
        parts.append(text[start:cut.start()])
        start = cut.end() if drop_space else cut.start()
    return [*parts, text[start:]]


def count_tokens(text: str | Column, tokenizer_file: str, part_chars: int = PART_CHARS) -> Column:
    """Number of tokens of a text column; the file is read once, by the caller."""
    path = Path(tokenizer_file)
    kind, data = path.suffix, path.read_bytes()
    _encoder(kind, data)

    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode, drop_space = _encoder(kind, data)
        for texts in batches:
            totals = np.zeros(len(texts), np.int64)
            parts: list[str] = []
            owners: list[int] = []
            waiting = 0
            for i, t in enumerate(texts):
                for part in split_text(t or "", part_chars, drop_space):
                    parts.append(part)
                    owners.append(i)
                    waiting += len(part)
                    if waiting >= BATCH_CHARS:
                        np.add.at(totals, owners, encode(parts))
                        parts, owners, waiting = [], [], 0
            if parts:
                np.add.at(totals, owners, encode(parts))
            yield pd.Series(totals)

    return count(text)


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` (more than ``limit`` tokens) per row."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(F.col(id_column).alias("doc_id"), F.octet_length(text).cast("bigint").alias("n_bytes"),
                       count_tokens(text, tokenizer_file).alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > limit)
