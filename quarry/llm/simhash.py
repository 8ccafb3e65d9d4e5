"""Near-duplicate documents by SimHash with meet-in-the-middle ball hashing.

Two fingerprints within 2r bits of each other always have a common variant
within r bits of both. Each distinct fingerprint therefore emits its ball of
radius r, and fingerprints that meet on a variant are linked. No bucket can
grow with the data: it holds at most as many fingerprints as a ball has.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import stored
from quarry.llm.components import connected_components
from quarry.sources.tables import read_table

SEED = 42


def simhash64(text: str | None, shingle: int = 3) -> int:
    """Signed 64-bit SimHash of the word shingles of ``text``, repeats
    included: a bit is set if it is set in over half of the shingles' XXH64.
    Words are separated by ASCII white space and A-Z count as a-z. Fewer words
    than ``shingle`` form one shingle; no words (or NULL) give 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(end + 1 for end in ends)]
    spans = zip(starts, ends[shingle - 1:]) if len(words) > shingle else [(0, len(joined))]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view("<i8")[0])


def with_simhash(docs: DataFrame, text: str = "text", shingle: int = 3, out: str = "simhash") -> DataFrame:
    """Add ``out``: the SimHash of every whole text, as a signed long."""

    @F.pandas_udf("bigint")
    def digest(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash64(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn(out, digest(F.col(text)))


def near_fingerprints(prints: DataFrame, fingerprint: str, max_distance: int = 2) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints that connect everything within
    ``max_distance`` (an even number of) bits.

    Members of one bucket all lie within ``max_distance`` of each other, so
    linking neighbours in sorted order connects the same groups as all pairs
    would."""
    if max_distance % 2:
        raise ValueError("max_distance must be even: both sides emit half of it")
    flips = [sum(1 << b for b in bits) for k in range(max_distance // 2 + 1) for bits in combinations(range(64), k)]
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in flips])
    balls = (prints.select(F.col(fingerprint).alias("b")).filter("b IS NOT NULL").distinct()
             .withColumn("mask", F.explode(masks)).select("b", F.col("b").bitwiseXOR(F.col("mask")).alias("variant")))
    met = balls.withColumn("a", F.lag("b").over(Window.partitionBy("variant").orderBy("b")))
    return (met.filter("a IS NOT NULL").select("a", "b").distinct()
            .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``(doc_id, simhash, component_id)`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked, directly or through others; ``component_id`` is the smallest
    doc_id of the linked group. NULL, empty and blank texts all have
    fingerprint 0 and are linked like any others. Repeated rows are all kept;
    a row with a NULL id takes its group's smallest id, NULL if there is none.
    """
    prints = stored(with_simhash(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", shingle)
                    .select("doc_id", "simhash"), "simhash")
    firsts = prints.groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(near_fingerprints(prints, "simhash", max_distance))
    named = firsts.join(groups, F.col("simhash") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "simhash"))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (prints.join(named.join(least, "component").select("simhash", "component_id"), "simhash", "left")
            .select("doc_id", "simhash", "component_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its three-word-shingle SimHash (16 hex digits) and
    the smallest id of its group of near-duplicates (at most 2 bits apart)."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, max_distance=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")
