"""Replace personal numbers and dates by format-preserving pseudonyms.

Candidates are found by their shape and validated: payment cards by their check digit,
IBANs by their remainder, US social security numbers by their numbering rules, IPv4 addresses by
range and dates by the calendar. A valid value is read as one number within its format and sent
through a keyed Feistel network that permutes exactly the values of that format: the pseudonym is
valid too, different values stay different, and equal values get equal pseudonyms in every
document. Local parts of e-mail addresses are treated the same way. Whoever has the key can
reverse the permutation.

Every North American phone number is replaced, also one that the numbering rules rule out; its
pseudonym is then ruled out too. Cards and IBANs may have other digits or words around them, such as
an expiry date: each run of groups is tried that looks as they are written. Where a pseudonym would make
a run valid that was not, the next one in the permutation is taken, so that the way back finds the same
places; only there a value's pseudonym depends on the digits before it.

A null text stays null; all other text is left as it is, byte for byte.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from functools import lru_cache
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, LAST_DAY = date(1900, 1, 1), date(2099, 12, 31)

_SHAPES = re.compile(
    r"(?<![\w.+-])(?:"
    r"(?P<ip>\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?![\w]|\.\d))"
    r"|(?P<iso>\d{4}-\d\d-\d\d(?![\w-]))"
    r"|(?P<dmy>\d\d([./])\d\d\4\d{4}(?!\w))"
    r"|(?P<ssn>\d{3}-\d\d-\d{4}(?![\w-]))"
    r"|(?P<phone>(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w))"
    r"|(?P<card>\d(?:[ -]?\d){12,18}(?![\w-]))"
    r"|(?P<iban>[A-Z]{2}\d\d(?: ?[A-Z0-9]){11,30}(?!\w)))"
    r"|(?<=\+)(?P<intl>1 ?\(\d{3}\) ?\d{3}-\d{4}(?!\w))", re.A)
_DIGIT = re.compile(r"[0-9]")
_MAIL = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?=@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)")


def permute(value: int, size: int, key: bytes, format_name: str, back: bool = False) -> int:
    """A keyed permutation of 0 ... size - 1; ``back`` reverses it."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, width = (1 << half) - 1, (half + 7) // 8
    rounds = range(ROUNDS - 1, -1, -1) if back else range(ROUNDS)
    while True:  # values outside the format go round again, which keeps it a permutation
        left, right = value >> half, value & mask
        for r in rounds:
            data = b"%s|%d|%d|%d" % (format_name.encode(), size, r, left if back else right)
            mixed = int.from_bytes(blake2b(data, key=key, digest_size=min(64, width + 8)).digest(), "big") & mask
            left, right = (right ^ mixed, left) if back else (right, left ^ mixed)
        value = left << half | right
        if value < size:
            return value


def _mixed(text: str, radices: list[int], digits: list[int], key: bytes, name: str, back: bool) -> list[int]:
    size = value = 0
    size = 1
    for r, d in zip(radices, digits):
        size, value = size * r, value * r + d
    value = permute(value, size, key, name, back)
    out = []
    for r in reversed(radices):
        value, d = divmod(value, r)
        out.append(d)
    return out[::-1]


def _refill(text: str, digits: str) -> str:
    """``text`` with its digits replaced in order."""
    left = iter(digits)
    return "".join(next(left) if c.isdigit() else c for c in text)


def luhn_digit(digits: str) -> int:
    """The check digit that belongs after ``digits``."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return -total % 10


def _card(text: str, key: bytes, back: bool) -> str | None:
    d = re.sub(r"\D", "", text)
    if luhn_digit(d[:-1]) != int(d[-1]) or len(set(d)) == 1:
        return None
    size = 10 ** (len(d) - 2)
    body = d[0] + str(permute(int(d[1:-1]), size, key, "card", back)).zfill(len(d) - 2)
    return _refill(text, body + str(luhn_digit(body)))


def _iban_rest(text: str) -> int:
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97


def _iban(text: str, key: bytes, back: bool) -> str | None:
    plain = text.replace(" ", "")
    if _iban_rest(plain) != 1:
        return None
    radices = [10 if c.isdigit() else 26 for c in plain[4:]]
    digits = [int(c) if c.isdigit() else ord(c) - 65 for c in plain[4:]]
    new = _mixed(plain, radices, digits, key, "iban" + plain[:2], back)
    body = "".join(str(n) if r == 10 else chr(65 + n) for n, r in zip(new, radices))
    full = iter(plain[:2] + f"{98 - _iban_rest(plain[:2] + '00' + body):02d}" + body)
    return "".join(c if c == " " else next(full) for c in text)


def _phone(text: str, key: bytes, back: bool) -> str | None:
    d = re.sub(r"\D", "", text)
    front, n = d[:-10], [int(c) for c in d[-10:]]
    if n[0] < 2 or n[3] < 2:
        value = d[-10:]
        while True:  # valid numbers have pseudonyms of their own
            value = str(permute(int(value), 10 ** 10, key, "other phone", back)).zfill(10)
            if value[0] < "2" or value[3] < "2":
                return _refill(text, front + value)
    low = [2, 0, 0, 2] + [0] * 6
    new = _mixed(text, [10 - x for x in low], [a - b for a, b in zip(n, low)], key, "phone", back)
    return _refill(text, front + "".join(str(a + b) for a, b in zip(new, low)))


def _ssn(text: str, key: bytes, back: bool) -> str | None:
    area, group, serial = map(int, text.split("-"))
    if not (0 < area < 900 and area != 666 and group and serial):
        return None
    a, g, s = _mixed(text, [898, 99, 9999], [area - 1 - (area > 666), group - 1, serial - 1], key, "ssn", back)
    return f"{a + 1 + (a >= 665):03d}-{g + 1:02d}-{s + 1:04d}"


def _ip(text: str, key: bytes, back: bool) -> str | None:
    parts = text.split(".")
    if any(int(p) > 255 or str(int(p)) != p for p in parts):
        return None
    return ".".join(map(str, _mixed(text, [256] * 4, list(map(int, parts)), key, "ip", back)))


def _day(year: str, month: str, day: str, key: bytes, back: bool) -> date | None:
    try:
        value = date(int(year), int(month), int(day))
    except ValueError:
        return None
    if not FIRST_DAY <= value <= LAST_DAY:
        return None
    size = (LAST_DAY - FIRST_DAY).days + 1
    return FIRST_DAY + timedelta(permute((value - FIRST_DAY).days, size, key, "date", back))


def _iso(text: str, key: bytes, back: bool) -> str | None:
    new = _day(*text.split("-"), key, back)
    return new and new.isoformat()


def _dmy(text: str, key: bytes, back: bool) -> str | None:
    new = _day(text[6:], text[3:5], text[:2], key, back)
    return new and f"{new.day:02d}{text[2]}{new.month:02d}{text[2]}{new.year}"


def _mail(text: str, key: bytes, back: bool) -> str:
    at = [i for i, c in enumerate(text) if c.isalnum()]
    if not at:
        return text
    lows = ["0" if text[i].isdigit() else "a" if text[i].islower() else "A" for i in at]
    radices = [10 if x == "0" else 26 for x in lows]
    shape = re.sub(r"[a-z]", "a", re.sub(r"[A-Z]", "A", re.sub(r"\d", "0", text)))
    new = _mixed(text, radices, [ord(text[i]) - ord(x) for i, x in zip(at, lows)], key, "mail" + shape, back)
    out = list(text)
    for i, x, n in zip(at, lows, new):
        out[i] = chr(ord(x) + n)
    return "".join(out)


_FORMATS: dict[str, Callable[[str, bytes, bool], str | None]] = {
    "card": _card, "iban": _iban, "phone": _phone, "intl": _phone, "ssn": _ssn, "ip": _ip, "iso": _iso, "dmy": _dmy}
#: How values are written that consist of groups.
_GROUPS = {
    "card": re.compile(r"[2-6](?:\d{12,18}|\d{3}([ -])\d{4}\1\d{4}\1(?:\d|\d{4}(?:\1\d{3})?)|\d{3}([ -])\d{6}\2\d{4,5}"
                       r"|\d{5}[ -]\d{13})", re.A),
    "iban": re.compile(r"\w{15,34}|\w{4}(?: \w{4}){2,7}(?: \w{1,4})?", re.A)}


def _ends(kind: str, text: str, inner: bool) -> list[int]:
    """Where a value that starts ``text`` may end, in the order to try.

    What follows a card is mostly its expiry date or code, so the fewest groups come first. Part of an
    IBAN must not be taken for the whole, so there the most groups come first. Groups of other sizes
    count only as a whole, and not when ``inner`` says that they are the rest of a longer ``text``:
    among the runs of any list of numbers some pass the check.
    """
    if kind not in _GROUPS:
        return [len(text)]
    ends = [m.start() for m in re.finditer(r"[ -]|$", text)]
    usual = [e for e in ends if _GROUPS[kind].fullmatch(text, 0, e)]
    return (usual if kind == "card" else usual[::-1]) + [len(text)] * (not inner and ends[-1] not in usual)


def replacer(key: bytes, back: bool = False) -> Callable[[str | None], tuple[str | None, int]]:
    """A function from a text to the text with pseudonyms and their number."""
    known = lru_cache(10_000)(lambda kind, value: _FORMATS[kind](value, key, back))
    mail = lru_cache(10_000)(lambda value: _mail(value, key, back))

    def replace(text: str | None) -> tuple[str | None, int]:
        if text is None:
            return None, 0
        n = 0

        def new_line(line: str) -> str:
            nonlocal n
            out, done, at, seen = [], 0, 0, 0
            failed: list[tuple[str, int, int]] = []
            while m := _SHAPES.search(line, at):
                kind, start = m.lastgroup, m.start()
                failed = [f for f in failed if f[2] > start]
                for end in (start + e for e in _ends(kind, m[0], start < seen)):
                    value = known(kind, line[start:end])
                    if value is not None:
                        while any(known(k, line[a:start] + (value + line[end:b])[:b - start]) for k, a, b in failed):
                            value = known(kind, value)
                        out += line[done:start], value
                        done = at = end
                        n += 1
                        break
                    failed.append((kind, start, end))
                else:
                    at = start + re.search(r"[ -]|$", m[0]).start() if kind in _GROUPS else m.end()
                    seen = max(seen, m.end())
            return "".join(out) + line[done:]

        def new_mail(m: re.Match) -> str:
            nonlocal n
            n += 1
            return mail(m[0])

        parts = _MAIL.sub(new_mail, text) if "@" in text else text
        if _DIGIT.search(parts):
            parts = "\n".join([new_line(x) if _DIGIT.search(x) else x for x in parts.split("\n")])
        return parts, n

    return replace


def pseudonymise(text: str | Column, key: str, back: bool = False) -> Column:
    """``struct<text, replaced>`` of a text column."""
    secret = blake2b(key.encode()).digest()

    @F.pandas_udf("text string, replaced int")
    def swap(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        replace = replacer(secret, back)
        for texts in batches:
            yield pd.DataFrame([replace(t) for t in texts], columns=["text", "replaced"])

    return swap(text)


def pseudonymised_documents(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in the text and their number in ``replaced``, in place of any such column.

    A null text stays null. Rows that repeat an id or a text are treated alike, each on its own.
    """
    done = docs.withColumn(text_column, pseudonymise(text_column, key))
    return done.withColumn("replaced", F.col(text_column)["replaced"]).withColumn(text_column, F.col(text_column)["text"])
