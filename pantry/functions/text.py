"""Text normalization used to match user-typed values.

``F.trim`` removes only the space character U+0020 at both ends; tabs and other
white space stay, so an address typed with a trailing tab stays unmatched.
``F.upper`` is Unicode upper case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_place(c: str | Column) -> Column:
    """``upper(trim(c))``: the comparison form of a typed city or state."""
    return F.upper(F.trim(col_(c)))


def clean_tag(c: str | Column) -> Column:
    """Remove every double quote, then trim outer spaces; case is kept."""
    return F.trim(F.replace(col_(c), F.lit('"'), F.lit("")))


def full_name(first: str | Column, last: str | Column) -> Column:
    """``first || ' ' || last``; NULL when either part is NULL."""
    return F.concat(col_(first), F.lit(" "), col_(last))


def contains_any_ignore_case(c: str | Column, fragments: list[str]) -> Column:
    """True when ``c`` contains one of ``fragments``, ignoring case."""
    cond = F.lit(False)
    for frag in fragments:
        cond = cond | col_(c).ilike(f"%{frag}%")
    return cond
