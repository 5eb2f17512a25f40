"""Title keys used to join link tables, page tables and Wikidata sitelinks.

Page tables store titles with underscores for spaces; Wikidata stores them with spaces.
Two comparison modes exist: ``exact`` compares titles as stored, and ``stripped`` drops
the characters an older lossy dump parser lost, so that its matches (and its collisions,
such as ``Gamma_(x)`` and ``Gamma_x``) can be reproduced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TITLE_MODES = ("exact", "stripped")

# Characters removed from page-side titles in stripped mode:
# backslash, apostrophe, left and right parenthesis, comma.
STRIPPED_CHARS = "\\'(),"

# Characters removed from Wikidata titles in stripped mode (no backslash):
# apostrophe, left and right parenthesis, comma.
STRIPPED_SITELINK_CHARS = "'(),"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def check_mode(title_mode: str) -> str:
    if title_mode not in TITLE_MODES:
        raise ValueError(f"title_mode must be one of {TITLE_MODES}, got {title_mode!r}")
    return title_mode


def stripped_title(col) -> Column:
    """The lossy join key: the title without backslashes, apostrophes, parentheses and commas.

    An empty result is null, so it matches nothing in an equi-join.
    """
    return F.nullif(F.translate(_col(col), STRIPPED_CHARS, ""), F.lit(""))


def title_key(col, title_mode: str = "exact") -> Column:
    """Join key of a page-table title in the given mode."""
    check_mode(title_mode)
    return _col(col) if title_mode == "exact" else stripped_title(col)


def clean_title(col, title_mode: str = "exact") -> Column:
    """Wikidata title in page-table form: null becomes empty, each space an underscore.

    ``stripped`` mode also drops apostrophes, parentheses and commas.
    """
    check_mode(title_mode)
    c = F.translate(F.coalesce(_col(col), F.lit("")), " ", "_")
    if title_mode == "stripped":
        c = F.translate(c, STRIPPED_SITELINK_CHARS, "")
    return c


def is_valid_title(col) -> Column:
    """True when the title holds no Unicode decimal digit (any script); null for null."""
    return ~_col(col).rlike(r"\p{Nd}")
