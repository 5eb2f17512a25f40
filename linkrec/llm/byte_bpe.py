"""Byte-level BPE tokens of whole texts, and the texts of tokens, from a ranks file.

A ranks file lists byte strings (base64) with their ranks, which are the token ids. The vocabulary
is written out as a sentencepiece BPE model: every byte becomes one letter, a token is the word of its
bytes' letters, and its score is the negative rank, so that sentencepiece merges the same pairs in
the same order. The model normalises nothing. A text is cut into the matches of a split pattern; each
is encoded on its own, and once per task if it comes again. Decoding maps ids back to their bytes.

Token ids are kept as little-endian unsigned 32-bit integers in one binary value, four bytes a token,
as training jobs read them. A null text counts as empty. No special token is added or recognised.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from linkrec.llm.token_counts import PART_CHARS, split_text

#: English contractions, words, numbers and signs with the space before them, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A task remembers the tokens of matches of so many characters in total, then starts anew.
REMEMBERED = 1 << 22

_FIRST_LETTER = 0x100  # letters of bytes: 256 characters from here on, none of which is white space
_NORMAL, _UNKNOWN, _BPE = 1, 2, 2  # kinds of pieces and models in sentencepiece's file format


def read_ranks(data: bytes) -> dict[bytes, int]:
    """The tokens of a ranks file with their ids."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


def letters(token: bytes) -> str:
    """One letter for each byte."""
    return "".join(chr(_FIRST_LETTER + b) for b in token)


def _field(number: int, value: bytes | int | float) -> bytes:
    """One field of a protocol buffer message."""
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    whole = value if isinstance(value, int) else len(value)
    size = bytearray()
    while whole > 127:
        size.append(whole & 127 | 128)
        whole >>= 7
    size.append(whole)
    return bytes([number << 3]) + size if isinstance(value, int) else bytes([number << 3 | 2]) + size + value


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """A sentencepiece BPE model of the vocabulary; piece ``i`` is the token with the ``i``-th lowest rank."""
    pieces = [(letters(t), -float(r), _NORMAL) for t, r in sorted(ranks.items(), key=lambda x: x[1])]
    pieces.append(("<unk>", 0.0, _UNKNOWN))
    out = [_field(1, _field(1, p.encode()) + _field(2, score) + _field(3, kind)) for p, score, kind in pieces]
    out.append(_field(2, _field(3, _BPE)))
    # No added space at the start, no white space removed or replaced.
    out.append(_field(3, _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)))
    return b"".join(out)


def text_encoder(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Callable[[str], bytes]:
    """A function from a text to its packed token ids."""
    import sentencepiece

    missing = [b for b in range(256) if bytes([b]) not in ranks]
    if missing:
        raise ValueError(f"the vocabulary lacks {len(missing)} single bytes")
    model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(ranks))
    ids = np.array(sorted(ranks.values()), "<u4")
    whole = {t.decode(): np.array([r], "<u4").tobytes() for t, r in ranks.items() if _is_text(t)}
    split = regex.compile(pattern).findall
    known, held = dict(whole), 0

    def encode(text: str) -> bytes:
        nonlocal known, held
        out = []
        for part in split_text(text, PART_CHARS, False):
            found = split(part)
            if held > REMEMBERED:
                known, held = dict(whole), 0
            new = [w for w in set(found) if w not in known]
            if new:
                held += sum(map(len, new))
                for word, pieces in zip(new, model.encode([letters(w.encode()) for w in new], num_threads=1)):
                    known[word] = ids[pieces].tobytes()
            out.append(b"".join(map(known.__getitem__, found)))
        return b"".join(out)

    return encode


def _is_text(token: bytes) -> bool:
    try:
        token.decode()
        return True
    except UnicodeDecodeError:
        return False


def encode_text(text: str | Column, ranks_file: str, pattern: str = SPLIT_PATTERN) -> Column:
    """The packed token ids of a text column; the file is read once, by the caller."""
    with open(ranks_file, "rb") as f:
        data = f.read()

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of_text = text_encoder(read_ranks(data), pattern)
        for texts in batches:
            yield pd.Series([of_text(t or "") for t in texts], dtype=object)

    return encode(text)


def decode_ids(ids: str | Column, ranks_file: str) -> Column:
    """The bytes that packed token ids stand for; null for null, and an unknown id fails the job."""
    with open(ranks_file, "rb") as f:
        data = f.read()

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        token = {r: t for t, r in read_ranks(data).items()}.__getitem__
        for packed in batches:
            yield pd.Series([None if p is None else b"".join(map(token, np.frombuffer(p, "<u4").tolist()))
                             for p in packed], dtype=object)

    return decode(ids)
