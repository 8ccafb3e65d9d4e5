"""String and number parsing expressions shared by the line and record parsers.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts; stripping "white space at both
# ends" of a raw line removes exactly these.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A decimal number with optional sign, fraction and exponent, or nan / inf /
# infinity in any case. Spark's own cast also takes forms such as "1d", so the
# grammar is checked first.
DECIMAL_PATTERN = r"^[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove white space from both ends (plain ``trim`` only removes spaces)."""
    return F.btrim(col_(c), F.lit(WHITESPACE))


def decimal_from_stripped(s: Column) -> Column:
    """DOUBLE from text already stripped of white space; NULL unless it fits
    DECIMAL_PATTERN. Spark's cast reads nan, inf and infinity in any case; a
    signed nan, which the cast refuses, is the only valid text it leaves
    NULL."""
    return F.when(s.rlike(DECIMAL_PATTERN), F.coalesce(s.try_cast("double"), F.lit(float("nan"))))


def parse_decimal(c: Column | str) -> Column:
    """Parse text to DOUBLE after stripping white space (see
    decimal_from_stripped). For a costly input expression, strip it in an
    earlier projection and call decimal_from_stripped, so the input is
    computed once."""
    return decimal_from_stripped(strip_whitespace(c))


def parse_integer(c: Column | str) -> Column:
    """Parse text to BIGINT after stripping white space; NULL for anything that
    is not an optionally signed run of digits, or that overflows."""
    s = strip_whitespace(c)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("bigint"))


def split_keep_empty(c: Column | str, sep: str) -> Column:
    """Split at every occurrence of a literal separator, keeping empty pieces."""
    return F.split(col_(c), _regex_escape(sep), -1)


def count_char(c: Column | str, ch: str) -> Column:
    """Occurrences of one character."""
    col = col_(c)
    return F.length(col) - F.length(F.replace(col, F.lit(ch), F.lit("")))


def field_from_end(line: Column | str, k: int, sep: str = ",") -> Column:
    """The k-th field counted from the right; NULL when the line has fewer than
    k fields. Counting from the right keeps separators inside earlier fields
    (such as commas in names) from shifting the field. Plain substring
    searches, no array or regular expression, so it stays cheap wherever the
    optimizer repeats it."""
    col = col_(line)
    last_k = F.substring_index(col, sep, -k)
    return F.when(count_char(col, sep) >= k - 1, F.substring_index(last_k, sep, 1))


def _regex_escape(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in sep)
