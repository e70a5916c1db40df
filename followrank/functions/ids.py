"""Column expressions that read node ids out of edge-list text.

A line ``a b`` says that ``a`` follows ``b``.  Tokens are separated by runs of
ASCII white space; a line that starts with a separator has an empty first token.
A token is an id when it is an optional sign followed by decimal digits and fits
in a signed 64-bit integer.  Decimal digits of any Unicode script count by their
value, so Arabic-Indic or full-width digits spell the same ids as ASCII ones.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators between tokens: space, tab, LF, CR, form feed and vertical tab (Java regex).
ASCII_WHITESPACE_RUN = "[ \\t\\n\\r\\f\\u000B]+"
# Same separator set in RE2 syntax, for SQL engines such as DuckDB.
ASCII_WHITESPACE_RUN_RE2 = "[ \\t\\n\\r\\f\\v]+"
# An id token once every digit is ASCII.
SIGNED_DIGITS = "^[+-]?[0-9]+$"


@lru_cache(maxsize=1)
def unicode_digit_map() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit (category Nd) and its ASCII value.

    Built from the Unicode database rather than listed: about 670 characters.
    """
    source, target = [], []
    for cp in range(0x80, 0x110000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            source.append(ch)
            target.append(str(unicodedata.decimal(ch)))
    return "".join(source), "".join(target)


def ascii_digits(text: Column) -> Column:
    """Replaces Unicode decimal digits by their ASCII equivalents; text in ASCII, as nearly all is, stays untouched."""
    source, target = unicode_digit_map()
    return F.when(F.octet_length(text) == F.char_length(text), text).otherwise(F.translate(text, source, target))


def _ascii_id(token: Column) -> Column:
    return F.when(token.rlike(SIGNED_DIGITS), token.try_cast("long"))


def parse_id(token: Column) -> Column:
    """A token's value as a long, or null when the token is not an id."""
    return _ascii_id(ascii_digits(token))


def edge_tokens(value: Column) -> Column:
    """The first two tokens of a line and the unsplit rest (at most three items)."""
    return F.split(value, ASCII_WHITESPACE_RUN, 3)


def parse_edge(value: Column) -> tuple[Column, Column]:
    """(src, dst) of an edge line; either is null when the line is malformed."""
    tokens = edge_tokens(ascii_digits(value))
    return _ascii_id(F.get(tokens, 0)), _ascii_id(F.get(tokens, 1))
