"""Streaming document frequencies and TF-IDF over arriving reviews.

Document frequency: each review contributes its distinct tokens plus one NULL
marker, and a single stateful count per token keeps both the document
frequencies and (under the NULL key) the number of documents.

TF-IDF: every micro-batch stores its term counts and its document-frequency
partials in its own ``batch_id=N`` partitions, then rewrites the vocabulary
table (the 100 tokens of highest document frequency with their idf over all
reviews so far) and the scores table: the stored term counts joined with that
small, broadcast table. Scores of earlier reviews are thus restated whenever
n_docs, a document frequency or the vocabulary changes, without rewriting the
term counts of earlier batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import tokenize
from quarry.operators.tfidf import document_frequency, documents, term_frequency
from quarry.session import path_exists
from quarry.sources.tables import read_parquet_stream, table_path
from quarry.streaming.common import batch_partition_writer, latest_by_key, run_until_caught_up, stream_paths

VOCABULARY_SIZE = 100


def review_idf_job(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """(token, doc_freq, n_docs, idf) over the reviews arrived at ``source``."""
    checkpoint, output = stream_paths(spark, "review_idf", source)
    rows = read_parquet_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    marked = F.concat(F.array_distinct(tokenize("review")), F.array(F.lit(None).cast("string")))
    counts = (rows.filter(F.col("review").isNotNull()).select(F.explode(marked).alias("token"))
              .groupBy("token").agg(F.count(F.lit(1)).alias("doc_freq")))
    writer = counts.writeStream.outputMode("update").foreachBatch(batch_partition_writer(output))
    run_until_caught_up(writer, checkpoint)
    latest = latest_by_key(spark, output, ["token"], "token string, doc_freq bigint")
    n_docs = latest.filter(F.col("token").isNull()).agg(F.max("doc_freq")).scalar()
    return (latest.filter(F.col("token").isNotNull())
            .select("token", "doc_freq", n_docs.alias("n_docs"))
            .withColumn("idf", F.ln(F.col("n_docs") / F.col("doc_freq"))))


def _vocabulary(spark: SparkSession, root: str, k: int) -> DataFrame:
    df = spark.read.parquet(f"{root}/df").groupBy("token").agg(F.sum("doc_freq").alias("doc_freq"))
    n_docs = spark.read.parquet(f"{root}/docs").agg(F.sum("n_docs")).scalar()
    top = df.orderBy(F.col("doc_freq").desc(), F.col("token").asc()).limit(k)
    return top.select("token", F.ln(n_docs / F.col("doc_freq")).alias("idf"))


def _scores(spark: SparkSession, root: str, vocab: DataFrame) -> DataFrame:
    tf = spark.read.parquet(f"{root}/tf").drop("batch_id")
    scored = tf.join(F.broadcast(vocab), "token")
    tf_col = F.col("cnt") / F.col("doc_len")
    return scored.select("doc_id", "token", tf_col.alias("tf"), "idf", (tf_col * F.col("idf")).alias("tf_idf"))


def _tfidf_batch(spark: SparkSession, root: str, k: int, rewrite_scores: bool):
    def process(batch: DataFrame, batch_id: int) -> None:
        docs = documents(batch, "review", "review_id")
        term_frequency(docs).select("doc_id", "token", "cnt", "doc_len").write.mode("overwrite").parquet(
            f"{root}/tf/batch_id={batch_id}")
        document_frequency(docs).write.mode("overwrite").parquet(f"{root}/df/batch_id={batch_id}")
        docs.agg(F.count(F.lit(1)).alias("n_docs")).write.mode("overwrite").parquet(
            f"{root}/docs/batch_id={batch_id}")
        _vocabulary(spark, root, k).coalesce(1).write.mode("overwrite").parquet(f"{root}/vocabulary")
        if rewrite_scores:
            _write_scores(spark, root, batch_id)
    return process


def _write_scores(spark: SparkSession, root: str, batch_id: int) -> None:
    """Rewrite the scores table, then note the batch that it stands for."""
    _scores(spark, root, spark.read.parquet(f"{root}/vocabulary")).write.mode("overwrite").parquet(f"{root}/scores")
    spark.range(batch_id, batch_id + 1).write.mode("overwrite").parquet(f"{root}/scored_batch")


def _newest_batch(spark: SparkSession, root: str) -> int:
    return spark.read.parquet(f"{root}/docs").agg(F.max("batch_id")).first()[0]


def review_tfidf_job(spark: SparkSession, source: str, k: int = VOCABULARY_SIZE,
                     max_files_per_trigger: int | None = None, rewrite_scores: bool = True) -> DataFrame:
    """(doc_id, token, tf, idf, tf_idf) for the current k-token vocabulary
    over the reviews arrived at ``source``, each review a document.

    After every batch the scores table is rewritten, restating earlier scores
    for the new n_docs, document frequencies and vocabulary. That costs a pass
    over all stored term counts per batch; with ``rewrite_scores=False`` only
    the k-row vocabulary table is rewritten and the scores are derived from
    the stored term counts when read."""
    checkpoint, output = stream_paths(spark, "review_tfidf", source)
    rows = read_parquet_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    writer = rows.writeStream.foreachBatch(_tfidf_batch(spark, output, k, rewrite_scores))
    run_until_caught_up(writer, checkpoint)
    vocab = spark.read.parquet(f"{output}/vocabulary")
    if not rewrite_scores:
        return _scores(spark, output, vocab)
    newest, marker = _newest_batch(spark, output), f"{output}/scored_batch"
    if not path_exists(spark, f"{marker}/_SUCCESS") or spark.read.parquet(marker).first()[0] != newest:
        # Later batches came without a rewrite, or a stop came before it:
        # restate the scores from the stored state.
        _write_scores(spark, output, newest)
    return spark.read.parquet(f"{output}/scores")


def review_idf_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_idf_job(spark, table_path(data_dir, "reviews"))


def review_tfidf_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_tfidf_job(spark, table_path(data_dir, "reviews"))
