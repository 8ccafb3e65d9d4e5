"""Corpus cleaning from raw documents to encodable text, as stored stages.

Every stage reads what the stage before kept, and its result is written as
Parquet before the next one starts, so a restart or a lost executor costs one
stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import byte_bpe, decontamination, fuzzy_lines, language_id, simhash
from quarry.llm.common import stored
from quarry.sources.tables import read_table

LEAST_SCORE = 0.2  # a text further than this from every language is no prose


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach; all, if none
    is labelled. NULL, empty and wordless texts have no language and go; repeated
    rows are judged alike."""
    profiles = language_id.learn_profiles(docs)
    if not profiles:
        return docs
    judged = docs.withColumn("_p", language_id.predict_language(F.col("text"), profiles))
    return judged.filter((F.col("_p.lang_pred") != language_id.UNKNOWN) & (F.col("_p.score") >= LEAST_SCORE)).drop("_p")


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines out of documents that repeat, exactly or nearly, elsewhere.
    Every row stays, also one whose text is NULL, empty or used up."""
    cleaned = fuzzy_lines.dedup_lines(docs).drop("n_removed")
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of
    near-duplicates. Rows are told apart by themselves, not by their ids: of
    repeated rows one stays, and so does a unique text whose id occurs twice.
    NULL, empty and blank texts are near-duplicates of each other."""
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash.near_duplicates(rows, doc_id="_row", shingle=3, max_distance=2).withColumnRenamed("doc_id", "_row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first")
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(first).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that repeat no benchmark item, NULL and empty texts among
    them; repeated rows are judged alike."""
    marked = decontamination.with_benchmark_items(docs, read_table(spark, sf_dir, "benchmark"), out="_items")
    return marked.filter(F.size("_items") == 0).drop("_items")


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left: NULL for a NULL text, none for
    an empty one."""
    definition = byte_bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return docs.select("doc_id", "lang", "source", byte_bpe.token_ids(F.col("text"), definition).alias("ids"))


STAGES = [
    ("language ID", known_language),
    ("line dedup", distinct_lines),
    ("SimHash near-dedup", distinct_documents),
    ("benchmark decontamination", without_benchmarks),
    ("byte-level BPE", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each stored and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
