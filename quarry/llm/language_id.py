"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A language's profile lists the n-grams of one to three letters that are most
frequent in its labelled texts. A document is compared by the out-of-place
distance: how far each of its own most frequent n-grams stands from its place
in the profile, with the profile's length for one that is missing there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

UNKNOWN = "und"
PROFILE_SIZE = 400
# Labelled texts to learn from, per language: the bound that keeps training cheap.
TRAINING_TEXTS = 1500

Profiles = dict[str, np.ndarray]


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the distinct n-grams of a whole text and their counts. Letters
    are lower-cased; everything between words counts as one space."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), dtype="<u4").astype(np.int64)
    letter = _letters()[points]
    if not letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    points = np.concatenate([[32], np.where(letter, points, 32), [32]])
    points = points[np.concatenate([[True], (points[1:] != 32) | (points[:-1] != 32)])]
    pairs = points[:-1] << 21 | points[1:]
    triples = pairs[:-1] << 21 | points[2:]
    inner = points[1:-1] != 32  # no n-gram reaches over two words
    return np.unique(np.concatenate([points[points != 32], pairs, triples[inner]]), return_counts=True)


def most_frequent(codes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """Codes by falling count; equal counts by code."""
    return codes[np.lexsort((codes, -counts))[:size]]


def training_texts(docs: DataFrame, lang: str, key: str, limit: int) -> DataFrame:
    """Up to ``limit`` labelled rows per language, chosen by a hash of ``key``.
    The choice looks at ids only; no text is shuffled for it."""
    chosen = (docs.filter(F.col(lang).isNotNull()).select(key, lang)
              .withColumn("_n", F.row_number().over(Window.partitionBy(lang).orderBy(F.xxhash64(key), key)))
              .filter(F.col("_n") <= limit).select(F.col(key).alias("_key")).distinct())
    return docs.join(F.broadcast(chosen), F.col(key) == F.col("_key"), "left_semi")


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                   size: int = PROFILE_SIZE, limit: int = TRAINING_TEXTS) -> Profiles:
    """The ``size`` most frequent n-grams of each language in ``docs``, most
    frequent first. Rows without a text, letters or a label teach nothing."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, rows in batch.groupby("lang"):
                found = [ngram_counts(t) for t in rows["text"]]
                codes, place = np.unique(np.concatenate([c for c, _ in found]), return_inverse=True)
                totals = np.bincount(place, np.concatenate([n for _, n in found]), minlength=len(codes))
                yield pd.DataFrame({"lang": name, "code": codes, "n": totals.astype(np.int64)})

    rows = training_texts(docs, lang, key, limit).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    totals = rows.mapInPandas(count, "lang string, code bigint, n bigint").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    top = totals.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size)
    learned: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "rank").collect():  # languages x profile size
        learned.setdefault(row["lang"], []).append(row["code"])
    return {name: np.array(codes, dtype=np.int64) for name, codes in learned.items()}


def closest(text: str | None, profiles: Profiles, size: int) -> tuple[str, float]:
    """The language nearest to a whole text and how near it is: 1 for the same
    ranks, 0 for no common n-gram. Equal distances go to the first name."""
    codes, counts = ngram_counts(text)
    if not len(codes) or not profiles:
        return UNKNOWN, 0.0
    own, best = most_frequent(codes, counts, size), (UNKNOWN, -1.0)
    for name, profile in sorted(profiles.items()):
        order = np.argsort(profile)
        at = np.minimum(np.searchsorted(profile, own, sorter=order), len(profile) - 1)
        rank = order[at]
        off = np.where(profile[rank] == own, np.abs(rank - np.arange(len(own))), size)
        near = 1 - float(np.minimum(off, size).mean()) / size
        if near > best[1]:
            best = name, near
    return best


def predict_language(text: Column, profiles: Profiles, size: int = PROFILE_SIZE) -> Column:
    """``struct<lang_pred, score>`` for every whole text. A text that is NULL
    or has no letter is ``und`` with score 0."""

    @F.pandas_udf("struct<lang_pred: string, score: double>")
    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([closest(t, profiles, size) for t in texts], columns=["lang_pred", "score"])

    return run(text)


def held_out(key: Column) -> Column:
    """A third of the rows, by the CRC-32 of the key as text."""
    return F.crc32(F.encode(F.coalesce(key.cast("string"), F.lit("")), "UTF-8")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled
    ones; ``held_out`` marks the third that was not learned from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    profiles = learn_profiles(docs.filter(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predict_language(F.col("text"), profiles).alias("p"))
            .select("doc_id", "held_out", "p.lang_pred", "p.score"))
