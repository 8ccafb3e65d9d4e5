"""Jobs over the hotel reviews (``reviews``): cleaning, tokens, TF-IDF,
duplicates and corpus statistics.

Tokens of a review: lower-case it, turn each separator character into a
space, split at runs of spaces, and drop only a trailing empty piece (see
quarry.functions.text). NULL reviews are not documents.

Each ``*_SQL`` constant states the same result in plain SQL over the tables
as views (DuckDB dialect); the tests compare the two.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import content_id, tokenize
from quarry.operators.linear_model import load_model
from quarry.operators.moments import moments_by_chunk
from quarry.operators.ranking import top_k
from quarry.operators.regression import split_column
from quarry.operators.ridge import fit_ridge, fit_wide_ridge
from quarry.operators.scan import with_positions
from quarry.operators.tfidf import (
    content_groups, document_frequency, documents, inverse_document_frequency, sparse_scores, term_frequency,
    tf_idf, tf_idf_full, token_rows, top_terms_per_doc, top_vocabulary,
)
from quarry.session import run_path
from quarry.sources.csv import roundtrip_csv
from quarry.sources.tables import read_table, sink_parquet, spread

VOCABULARY_SIZE = 100


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reviews; tokenizing is CPU-bound, so a scan with too few
    partitions is spread over all cores."""
    return spread(read_table(spark, data_dir, "reviews"))


def review_documents(spark: SparkSession, data_dir: str, by_content: bool = False) -> DataFrame:
    return documents(reviews(spark, data_dir), "review", "review_id", by_content)


# The same cleaning in DuckDB: separator runs become one space, a trailing
# space is dropped, and the tokens are the pieces between single spaces.
_DOCS_SQL = """
docs AS (
  SELECT review_id AS doc_id, rating, review,
         regexp_replace(regexp_replace(lower(review), '[-.,:!?%#*|=()"<>/' || chr(10) || chr(9) || ' ]+', ' ', 'g'),
                        ' $', '') AS cleaned
  FROM reviews WHERE review IS NOT NULL),
toks AS (SELECT doc_id, rating, cleaned, string_split(cleaned, ' ') AS tokens FROM docs)
"""
_CONTENT_DOCS_SQL = """
cdocs AS (SELECT min(doc_id) AS doc_id, cleaned FROM docs GROUP BY cleaned),
ctoks AS (SELECT doc_id, cleaned, string_split(cleaned, ' ') AS tokens FROM cdocs)
"""


def _tfidf_sql(tokens_view: str, limit: str = f"LIMIT {VOCABULARY_SIZE}") -> str:
    return f"""
occ AS (SELECT doc_id, len(tokens) AS doc_len, unnest(tokens) AS token FROM {tokens_view}),
tf AS (SELECT doc_id, token, count(*) AS cnt, any_value(doc_len) AS doc_len FROM occ GROUP BY doc_id, token),
df AS (SELECT token, count(*) AS doc_freq FROM tf GROUP BY token),
idf AS (SELECT token, doc_freq, ln((SELECT count(*) FROM {tokens_view}) / doc_freq) AS idf FROM df),
vocab AS (SELECT token, idf FROM idf ORDER BY doc_freq DESC, token {limit}),
scores AS (SELECT tf.doc_id, tf.token, tf.cnt / tf.doc_len AS tf, vocab.idf, tf.cnt / tf.doc_len * vocab.idf AS tf_idf
           FROM tf JOIN vocab USING (token))
"""


# ------------------------------------------------------------ cleaning

def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review's cleaned text: its tokens joined by single spaces."""
    return review_documents(spark, data_dir).select(F.col("doc_id").alias("review_id"), "cleaned")


CLEAN_REVIEW_TEXT_SQL = f"WITH {_DOCS_SQL} SELECT doc_id AS review_id, cleaned FROM docs"


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token occurrence with its 0-based position."""
    rows = token_rows(review_documents(spark, data_dir))
    return rows.select(F.col("doc_id").alias("review_id"), F.col("pos").cast("int"), "token")


REVIEW_TOKENS_SQL = f"""WITH {_DOCS_SQL}
SELECT doc_id AS review_id, CAST(u.i - 1 AS INTEGER) AS pos, tokens[u.i] AS token
FROM toks, unnest(range(1, len(tokens) + 1)) AS u(i)
"""


def review_content_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review's 32-bit content hash of its token array, shifted by
    2^31 - 1: equal token arrays share it, and distinct ones may too."""
    df = reviews(spark, data_dir).filter(F.col("review").isNotNull())
    return df.select("review_id", content_id(tokenize("review")).alias("content_id"))


def duplicate_review_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of two or more reviews with the same token sequence (same text
    up to case and separators): least id, size, sorted ids and the number of
    distinct raw texts among them."""
    groups = content_groups(reviews(spark, data_dir), "review", "review_id")
    return groups.filter(F.col("n_rows") >= 2).select(
        "doc_id", F.col("n_rows").alias("n_reviews"), F.col("ids").alias("review_ids"), "n_exact")


DUPLICATE_REVIEW_GROUPS_SQL = f"""WITH {_DOCS_SQL}
SELECT min(doc_id) AS doc_id, count(*) AS n_reviews, list_sort(list(doc_id)) AS review_ids,
       count(DISTINCT review) AS n_exact
FROM docs GROUP BY cleaned HAVING count(*) >= 2
"""

# --------------------------------------------------------- frequencies

def review_term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (review, distinct token): count, review length and tf."""
    tf = term_frequency(review_documents(spark, data_dir))
    return tf.select(F.col("doc_id").alias("review_id"), "token", "cnt", "doc_len", "tf")


REVIEW_TERM_FREQUENCY_SQL = f"""WITH {_DOCS_SQL},
occ AS (SELECT doc_id, len(tokens) AS doc_len, unnest(tokens) AS token FROM toks)
SELECT doc_id AS review_id, token, count(*) AS cnt, CAST(any_value(doc_len) AS BIGINT) AS doc_len,
       count(*) / any_value(doc_len) AS tf
FROM occ GROUP BY doc_id, token
"""


def review_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per token: documents holding it, all documents, and ln of their ratio."""
    return inverse_document_frequency(review_documents(spark, data_dir))


REVIEW_IDF_SQL = f"""WITH {_DOCS_SQL},
df AS (SELECT token, count(*) AS doc_freq FROM (SELECT DISTINCT doc_id, unnest(tokens) AS token FROM toks) GROUP BY token)
SELECT token, doc_freq, (SELECT count(*) FROM toks) AS n_docs, ln((SELECT count(*) FROM toks) / doc_freq) AS idf FROM df
"""


def review_top_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 tokens found in the most reviews, with their idf."""
    idf = inverse_document_frequency(review_documents(spark, data_dir))
    return top_vocabulary(idf, VOCABULARY_SIZE).select("token", "doc_freq", "idf")


REVIEW_TOP_VOCABULARY_SQL = f"""WITH {_DOCS_SQL},
df AS (SELECT token, count(*) AS doc_freq FROM (SELECT DISTINCT doc_id, unnest(tokens) AS token FROM toks) GROUP BY token)
SELECT token, doc_freq, ln((SELECT count(*) FROM toks) / doc_freq) AS idf FROM df
ORDER BY doc_freq DESC, token LIMIT {VOCABULARY_SIZE}
"""


def review_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token occurrences, distinct tokens, reviews and distinct token
    sequences of the corpus."""
    docs = review_documents(spark, data_dir)
    n_distinct = document_frequency(docs).agg(F.count(F.lit(1))).scalar()
    return docs.agg(
        F.sum("doc_len").cast("bigint").alias("n_tokens"),
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_distinct(F.sha2("cleaned", 256)).alias("n_documents"),
    ).select("n_tokens", n_distinct.alias("n_distinct_tokens"), "n_reviews", "n_documents")


REVIEW_VOCABULARY_SIZE_SQL = f"""WITH {_DOCS_SQL}
SELECT CAST(sum(len(tokens)) AS BIGINT) AS n_tokens,
       (SELECT count(DISTINCT t) FROM (SELECT unnest(tokens) AS t FROM toks)) AS n_distinct_tokens,
       count(*) AS n_reviews, count(DISTINCT cleaned) AS n_documents
FROM toks
"""


def approx_distinct_review_tokens(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct tokens per rating and overall. Each rating keeps a
    mergeable HyperLogLog sketch; the overall estimate merges the rating
    sketches instead of rescanning tokens."""
    df = reviews(spark, data_dir).filter(F.col("review").isNotNull())
    per_rating = (df.select("rating", F.posexplode_outer(tokenize("review")).alias("_p", "token"))
                  .filter(F.col("_p").isNotNull())
                  .groupBy("rating").agg(F.hll_sketch_agg("token", lg_k).alias("sketch")))
    overall = per_rating.agg(F.hll_union_agg("sketch", True).alias("sketch")).select(
        F.lit("all").alias("scope"), F.lit(None).cast("int").alias("rating"), "sketch")
    both = per_rating.select(F.lit("rating").alias("scope"), "rating", "sketch").unionByName(overall)
    return both.select("scope", "rating", F.hll_sketch_estimate("sketch").cast("bigint").alias("approx_tokens"))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per rating value (NULL its own row) and their share."""
    counts = read_table(spark, data_dir, "reviews").groupBy("rating").agg(F.count(F.lit(1)).alias("n_reviews"))
    return counts.withColumn("share", F.col("n_reviews") / F.sum("n_reviews").over(Window.partitionBy()))


RATING_DISTRIBUTION_SQL = """
SELECT rating, count(*) AS n_reviews, count(*) / (SELECT count(*) FROM reviews) AS share FROM reviews GROUP BY rating
"""


def review_length_moments_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rating: count, mean and population variance of review length in
    tokens, merged from per-partition summaries."""
    lengths = (reviews(spark, data_dir).filter(F.col("review").isNotNull())
               .select("rating", F.size(tokenize("review")).cast("double").alias("doc_len")))
    return moments_by_chunk(lengths, "doc_len", by=["rating"]).select("rating", "n", "mean", "variance")


REVIEW_LENGTH_MOMENTS_BY_RATING_SQL = f"""WITH {_DOCS_SQL}
SELECT rating, count(*) AS n, avg(len(tokens)) AS mean, var_pop(len(tokens)) AS variance FROM toks GROUP BY rating
"""

# --------------------------------------------------------------- TF-IDF

def review_tfidf_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF of the 100 most widespread tokens, each review a document."""
    return tf_idf(review_documents(spark, data_dir), VOCABULARY_SIZE)


REVIEW_TFIDF_BY_ID_SQL = f"WITH {_DOCS_SQL}, {_tfidf_sql('toks')} SELECT * FROM scores"


def review_tfidf(spark: SparkSession, data_dir: str, n_files: int | None = None, show_top: int = 20) -> DataFrame:
    """TF-IDF of the 100 most widespread tokens with repeated token sequences
    merged into one document (id: least review id), written as a Parquet
    folder of ``n_files`` files (overwritten; by default the session's shuffle
    partition count, so the writers scale with the cluster) and returned read
    back. The ``show_top`` highest scores of the stored folder are shown."""
    scores = tf_idf(review_documents(spark, data_dir, by_content=True), VOCABULARY_SIZE)
    path = run_path(spark, "tfidf")
    files = n_files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = sink_parquet(scores, path, n_files=files)
    if show_top:
        _top_scores(stored, show_top).show(show_top, truncate=False)
    return stored


REVIEW_TFIDF_SQL = f"WITH {_DOCS_SQL}, {_CONTENT_DOCS_SQL}, {_tfidf_sql('ctoks')} SELECT * FROM scores"


def _top_scores(scores: DataFrame, k: int) -> DataFrame:
    return top_k(scores, [F.col("tf_idf").desc(), F.col("doc_id").asc(), F.col("token").asc()], k)


def review_tfidf_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest content-merged TF-IDF scores."""
    scores = tf_idf(review_documents(spark, data_dir, by_content=True), VOCABULARY_SIZE)
    return _top_scores(scores, 20)


REVIEW_TFIDF_TOP20_SQL = (f"WITH {_DOCS_SQL}, {_CONTENT_DOCS_SQL}, {_tfidf_sql('ctoks')} "
                          "SELECT * FROM scores ORDER BY tf_idf DESC, doc_id, token LIMIT 20")


def tfidf_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest end-to-end run: the 20 highest TF-IDF scores, each review a
    document."""
    scores = tf_idf(review_documents(spark, data_dir), VOCABULARY_SIZE)
    return _top_scores(scores, 20).select("doc_id", "token", "tf_idf")


TFIDF_ENTRY_SQL = (f"WITH {_DOCS_SQL}, {_tfidf_sql('toks')} "
                   "SELECT doc_id, token, tf_idf FROM scores ORDER BY tf_idf DESC, doc_id, token LIMIT 20")


def tfidf_full_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF of every token of every review, no vocabulary cut."""
    return tf_idf_full(review_documents(spark, data_dir))


TFIDF_FULL_VOCABULARY_SQL = f"WITH {_DOCS_SQL}, {_tfidf_sql('toks', limit='')} SELECT * FROM scores"


def review_top_terms_per_doc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review's three vocabulary tokens of highest TF-IDF."""
    return top_terms_per_doc(review_documents(spark, data_dir), 3, VOCABULARY_SIZE)


REVIEW_TOP_TERMS_PER_DOC_SQL = f"""WITH {_DOCS_SQL}, {_tfidf_sql('toks')}
SELECT doc_id, CAST(rank AS INTEGER) AS rank, token, tf_idf FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY tf_idf DESC, token) AS rank FROM scores) t
WHERE rank <= 3
"""


def reviews_csv_roundtrip(spark: SparkSession, data_dir: str, n_files: int | None = None) -> DataFrame:
    """The corpus written as quoted CSV with a header and read back with
    multi-line records; texts come back unchanged, NULL apart from empty."""
    df = reviews(spark, data_dir).select("review_id", "review", "rating")
    return roundtrip_csv(df, run_path(spark, "exports", "reviews_csv"), n_files)


# ---------------------------------------------------------------- search

SEARCH_PHRASE = "Quiet room near the beach"


def review_search(spark: SparkSession, data_dir: str, phrase: str = SEARCH_PHRASE, k: int = 10) -> DataFrame:
    """The ``k`` reviews that match a phrase best: the sum of tf * idf over its
    distinct tokens. Reviews with equal tokens are one document. Each review is
    reduced to a few counts in its own row, so no text is shuffled."""
    wanted = sorted(set(spark.range(1).select(tokenize(F.lit(phrase), drop_empty=True).alias("t")).first()["t"]))
    rows = spread(read_table(spark, data_dir, "reviews")).select("review_id", tokenize("review", drop_empty=True).alias("tokens"))
    counts = [(F.size("tokens") - F.size(F.array_remove("tokens", w))).alias(f"n{i}") for i, w in enumerate(wanted)]
    rows = rows.filter(F.size("tokens") > 0).select(
        "review_id", F.sha2(F.array_join("tokens", " "), 256).alias("key"), F.size("tokens").alias("size"), *counts)
    docs = rows.groupBy("key").agg(F.min("review_id").alias("doc_id"), F.first("size").alias("size"),
                                   *[F.first(f"n{i}").alias(f"n{i}") for i in range(len(wanted))])
    found = docs.agg(F.count(F.lit(1)).alias("n_docs"), *[F.count_if(F.col(f"n{i}") > 0).alias(f"df{i}") for i in range(len(wanted))]).first()
    score, matched = F.lit(0.0), F.lit(0)
    for i in range(len(wanted)):
        if found[f"df{i}"]:
            score += F.col(f"n{i}") / F.col("size") * math.log(found["n_docs"] / found[f"df{i}"])
            matched += (F.col(f"n{i}") > 0).cast("int")
    hits = docs.select("doc_id", score.alias("score"), matched.alias("n_matched")).filter("n_matched > 0")
    return top_k(hits, [F.desc("score"), F.asc("doc_id")], k)

# ---------------------------------------------------------------- rating

def rating_from_terms(spark: SparkSession, data_dir: str, train_ratio: float = 0.8) -> DataFrame:
    """How well the words of a review tell its rating: errors of a ridge
    regression on TF-IDF scores, over the leading reviews that it was trained on
    and over the rest, beside the error of always guessing the mean rating. The
    model is stored, and the stored model predicts."""
    rated = reviews(spark, data_dir).select(F.struct("review_id", "rating").alias("key"), "review")
    docs = documents(rated, "review", "key")
    vocabulary = {r["token"]: r["idf"] for r in top_vocabulary(inverse_document_frequency(docs), VOCABULARY_SIZE).collect()}
    scored = sparse_scores(docs, vocabulary).select("doc_id.review_id", F.col("doc_id.rating").cast("double").alias("label"), "features")
    rows = with_positions(scored.filter("label IS NOT NULL"), "review_id")
    rows = rows.withColumn("split", split_column(F.col("pos"), rows.count(), train_ratio))
    train = rows.filter(F.col("split") == "train")
    path = run_path(spark, "rating_model")
    fit_ridge(train, list(vocabulary)).save(spark, path)
    miss = F.col("label") - load_model(spark, path).sparse_prediction(F.col("features"))
    from_mean = F.col("label") - train.agg(F.avg("label")).scalar()
    return rows.withColumn("miss", miss).withColumn("from_mean", from_mean).groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("miss") * F.col("miss")).alias("mse"), F.avg(F.abs("miss")).alias("mae"),
        F.avg(F.col("from_mean") * F.col("from_mean")).alias("baseline_mse"))


def word_rating_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each word raises or lowers the rating: the weights of a ridge
    regression on the TF-IDF scores of all words, rare ones included, with the
    number of rated reviews that hold it. The row without a token holds the
    intercept and the number of all rated reviews."""
    rated = reviews(spark, data_dir).select(F.struct("review_id", "rating").alias("key"), "review")
    docs = documents(rated, "review", "key")
    scores = tf_idf_full(docs).select("doc_id.*", F.col("token").alias("term"), F.col("tf_idf").alias("value"))
    scores = sink_parquet(scores, run_path(spark, "rating_terms"))
    entries = scores.filter("rating IS NOT NULL").select(F.col("review_id").alias("row"), "term", "value")
    labels = scores.filter("rating IS NOT NULL").groupBy(F.col("review_id").alias("row")).agg(F.first("rating").cast("double").alias("label"))
    labels = sink_parquet(labels, run_path(spark, "rating_labels"))
    weights, intercept = fit_wide_ridge(entries, labels)
    held = scores.groupBy("term").agg(F.count("rating").alias("n_reviews"))
    words = held.join(weights, "term", "left").select(F.col("term").alias("token"), "n_reviews", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    return words.unionByName(labels.agg(F.count(F.lit(1)).alias("n_reviews")).select(
        F.lit(None).cast("string").alias("token"), "n_reviews", F.lit(intercept).alias("weight")))


# --------------------------------------------------------------- phrases

def review_phrases(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` pairs of neighbouring words that stand together more often than
    chance explains, by their log-likelihood ratio. Reviews with equal words
    are one document."""
    texts = reviews(spark, data_dir).select(F.array_join(tokenize("review", drop_empty=True), " ").alias("text")).distinct()
    tokens = texts.select(F.split("text", " ").alias("t"))
    neighbours = F.arrays_zip(F.slice("t", F.lit(1), F.size("t") - 1).alias("token_a"), F.slice("t", F.lit(2), F.size("t") - 1).alias("token_b"))
    pairs = sink_parquet(tokens.filter(F.size("t") > 1).select(F.inline(neighbours)).groupBy("token_a", "token_b").agg(
        F.count(F.lit(1)).alias("n_pairs")), run_path(spark, "word_pairs"))
    for side in ("a", "b"):
        totals = pairs.groupBy(f"token_{side}").agg(F.sum("n_pairs").cast("double").alias(f"n_{side}"))
        pairs = pairs.join(totals, f"token_{side}")
    total = pairs.agg(F.sum("n_pairs").cast("double")).scalar()
    pairs = pairs.withColumn("n", total)
    both, n_a, n_b, n = (F.col(c) for c in ("n_pairs", "n_a", "n_b", "n"))
    cells = [(both, n_a, n_b), (n_a - both, n_a, n - n_b), (n_b - both, n - n_a, n_b), (n - n_a - n_b + both, n - n_a, n - n_b)]
    score = sum(F.when(seen > 0, 2 * seen * F.ln(seen * n / (row * column))).otherwise(0.0) for seen, row, column in cells)
    found = pairs.filter(both * n > n_a * n_b).select("token_a", "token_b", "n_pairs", score.alias("score"))
    return top_k(found, [F.round("score", 6).desc(), F.asc("token_a"), F.asc("token_b")], k)


REVIEW_PHRASES_SQL = f"""WITH {_DOCS_SQL},
texts AS (SELECT DISTINCT list_filter(tokens, lambda t: t <> '') AS t FROM toks),
places AS (SELECT t, unnest(range(1, len(t))) AS i FROM texts),
pairs AS (SELECT t[i] AS a, t[i + 1] AS b, count(*)::DOUBLE AS o FROM places GROUP BY ALL),
sums AS (SELECT a, b, o, sum(o) OVER (PARTITION BY a) AS ra, sum(o) OVER (PARTITION BY b) AS cb, sum(o) OVER () AS n FROM pairs),
cells AS (SELECT a, b, o, ra, cb, n, unnest([[o, ra, cb], [ra - o, ra, n - cb], [cb - o, n - ra, cb], [n - ra - cb + o, n - ra, n - cb]]) AS c
          FROM sums WHERE o * n > ra * cb)
SELECT a AS token_a, b AS token_b, CAST(o AS BIGINT) AS n_pairs, 2 * sum(CASE WHEN c[1] > 0 THEN c[1] * ln(c[1] * n / (c[2] * c[3])) ELSE 0 END) AS score
FROM cells GROUP BY a, b, o ORDER BY round(score, 6) DESC, a, b LIMIT 100
"""
