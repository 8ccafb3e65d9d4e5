"""Multi-valued tags stored as one ``;``-joined string per row.

Tags are the pieces of the string split at every ``;``. Untrimmed pieces keep
their spaces (``' rock'`` and ``'rock'`` differ), as the catalogue stores them;
trimmed pieces lose leading and trailing spaces. Empty pieces are not tags and
a NULL string has none. A tag repeated within a row counts each time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.strings import split_keep_empty


def tag_array(tags: Column | str, trim: bool = False, sep: str = ";") -> Column:
    """The row's tags as an array (empty pieces removed)."""
    col = F.col(tags) if isinstance(tags, str) else tags
    parts = split_keep_empty(col, sep)
    if trim:
        parts = F.transform(parts, lambda t: F.trim(t))
    return F.filter(parts, lambda t: t != "")


def explode_tags(df: DataFrame, tags: str, out: str = "tag", trim: bool = False, distinct: bool = False,
                 keep: list[str] | None = None) -> DataFrame:
    """One row per tag occurrence (per distinct tag of the row when
    ``distinct``), carrying the ``keep`` columns."""
    arr = tag_array(tags, trim)
    if distinct:
        arr = F.array_distinct(arr)
    cols = keep if keep is not None else [c for c in df.columns]
    return df.select(*cols, F.explode(arr).alias(out))


def tag_counts(df: DataFrame, tags: str, trim: bool = False, out: str = "tag") -> DataFrame:
    """(tag, cnt): occurrences of every tag."""
    return explode_tags(df, tags, out, trim, keep=[]).groupBy(out).agg(F.count(F.lit(1)).alias("cnt"))


def top_tags(df: DataFrame, tags: str, k: int, trim: bool = False, out: str = "tag") -> DataFrame:
    """The k most frequent tags, ties by the smaller tag."""
    return tag_counts(df, tags, trim, out).orderBy(F.col("cnt").desc(), F.col(out).asc()).limit(k)


def rows_with_any_tag(df: DataFrame, tags: str, wanted: DataFrame, wanted_col: str = "tag",
                      trim: bool = False) -> DataFrame:
    """Rows carrying at least one of the tags in ``wanted`` (a small table
    whose size the caller bounds, e.g. a top-k list), each row once. The tag
    list is a scalar subquery, so the filter runs where the rows lie."""
    arr = tag_array(tags, trim)
    wanted_list = wanted.select(F.collect_set(wanted_col)).scalar()
    return df.filter(F.arrays_overlap(arr, wanted_list))
