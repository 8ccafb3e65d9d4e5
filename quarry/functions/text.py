"""Text cleaning and tokenizing as built-in column expressions.

A review is lower-cased, every separator character becomes a space, runs of
spaces collapse, and the text splits at single spaces. Only a trailing empty
piece is dropped, so a leading separator leaves an empty first token, and
text made only of separators gives one empty token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.strings import col_

# Characters that cleaning turns into a space: - . , : ! ? % # * | = ( ) " < > /
# line feed, tab and the space itself. Apostrophes, &, digits, carriage returns
# and everything else stay inside tokens.
SEPARATOR_CHARS = '-.,:!?%#*|=()"<>/\n\t '
SEPARATOR_RUN = "[" + SEPARATOR_CHARS.replace("\n", "\\n").replace("\t", "\\t") + "]+"


def clean_text(text: Column | str) -> Column:
    """Lower-cased text with separator runs replaced by one space and a
    trailing space removed; its tokens joined by single spaces."""
    collapsed = F.regexp_replace(F.lower(col_(text)), SEPARATOR_RUN, " ")
    return F.regexp_replace(collapsed, r" \z", "")


def tokens_of(cleaned: Column | str) -> Column:
    """Token array of cleaned text (see clean_text)."""
    return F.split(col_(cleaned), " ", -1)


def tokenize(text: Column | str, drop_empty: bool = False) -> Column:
    """Token array of raw text, with ``drop_empty`` without its empty tokens."""
    tokens = tokens_of(clean_text(text))
    return F.filter(tokens, lambda t: t != "") if drop_empty else tokens


def content_id(tokens: Column | str) -> Column:
    """32-bit Murmur3 hash of a token array, widened to BIGINT and shifted by
    2^31 - 1 so it lies in [-1, 2^32 - 2]. Distinct texts can collide."""
    return F.hash(col_(tokens)).cast("bigint") + F.lit(2147483647)


def content_key(cleaned: Column | str) -> Column:
    """Collision-safe identity of a token sequence: SHA-256 of the cleaned text."""
    return F.sha2(col_(cleaned), 256)
