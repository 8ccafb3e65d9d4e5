"""TF-IDF over a text corpus, as DataFrame operators.

    tf(d, t)  = count of t in d / number of tokens in d (empty tokens count)
    idf(t)    = ln(n_docs / doc_freq(t))          (unsmoothed)
    tf_idf    = tf * idf

A document is either one row (``id_col``) or, with ``by_content``, every row
sharing a token sequence, identified by its least id; copies then count once
in ``n_docs``. Token sequences are compared through their cleaned text, which
joins the tokens with single spaces and so identifies the sequence exactly.

Plan shape: documents are tokenized where they are read. Arrays are exploded
with the ``_outer`` generators followed by a NULL filter on the generated
column: for a plain explode Spark infers a ``size(array) > 0`` filter and
pushes it, with the whole tokenizing expression, below any repartition that
spreads the rows, so the text would be tokenized twice, once unspread. Document frequency
explodes each document's *distinct* tokens and counts them with a map-side
partial aggregate, so a token found in every document costs one row per
partition before the shuffle. The vocabulary is a top-k (at most k rows),
handed to every task as one map value; vocabulary counts are taken inside each
document's row, so scoring needs no shuffle at all. The document length is the
size of the token array, known before exploding, so no window is needed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import clean_text, content_key, tokens_of
from quarry.functions.vectors import lit_vector, sparse_vector

# Fan-out of the salted join between term rows and the full document
# frequency table: a token found in most documents spreads over this many
# tasks instead of one.
DEFAULT_SALT = 16


def documents(df: DataFrame, text: str, id_col: str, by_content: bool = False) -> DataFrame:
    """(doc_id, cleaned, tokens, doc_len) for rows with non-NULL text."""
    base = df.filter(F.col(text).isNotNull()).select(F.col(id_col).alias("doc_id"), clean_text(text).alias("cleaned"))
    if by_content:
        base = base.groupBy("cleaned").agg(F.min("doc_id").alias("doc_id"))
    return base.select("doc_id", "cleaned", tokens_of("cleaned").alias("tokens")).withColumn(
        "doc_len", F.size("tokens").cast("bigint"))


def token_rows(docs: DataFrame) -> DataFrame:
    """(doc_id, pos, token): one row per token occurrence, 0-based position."""
    return docs.select("doc_id", F.posexplode_outer("tokens").alias("pos", "token")).filter(F.col("pos").isNotNull())


def term_frequency(docs: DataFrame) -> DataFrame:
    """(doc_id, token, cnt, doc_len, tf) for every distinct token of each document."""
    counts = (docs.select("doc_id", "doc_len", F.posexplode_outer("tokens").alias("_p", "token"))
              .filter(F.col("_p").isNotNull())
              .groupBy("doc_id", "token", "doc_len").agg(F.count(F.lit(1)).alias("cnt")))
    return counts.select("doc_id", "token", "cnt", "doc_len", (F.col("cnt") / F.col("doc_len")).alias("tf"))


def document_frequency(docs: DataFrame) -> DataFrame:
    """(token, doc_freq): documents holding each token."""
    return (docs.select(F.posexplode_outer(F.array_distinct("tokens")).alias("_p", "token"))
            .filter(F.col("_p").isNotNull())
            .groupBy("token").agg(F.count(F.lit(1)).alias("doc_freq")))


def n_documents(docs: DataFrame) -> Column:
    """Number of documents, as a scalar subquery usable in any expression."""
    return docs.agg(F.count(F.lit(1))).scalar()


def inverse_document_frequency(docs: DataFrame) -> DataFrame:
    """(token, doc_freq, n_docs, idf) for every token."""
    return (document_frequency(docs)
            .withColumn("n_docs", n_documents(docs))
            .withColumn("idf", F.ln(F.col("n_docs") / F.col("doc_freq"))))


def top_vocabulary(idf: DataFrame, k: int = 100) -> DataFrame:
    """The k tokens of highest document frequency, ties by token."""
    return idf.orderBy(F.col("doc_freq").desc(), F.col("token").asc()).limit(k)


def vocabulary_map(docs: DataFrame, k: int = 100) -> Column:
    """The k-token vocabulary as a map token -> idf, a scalar subquery of at
    most k entries."""
    vocab = top_vocabulary(inverse_document_frequency(docs), k)
    return vocab.agg(F.map_from_entries(F.collect_list(F.struct("token", "idf")))).scalar()


def vocabulary_counts(docs: DataFrame, k: int = 100, vocabulary: Column | None = None) -> DataFrame:
    """(doc_id, doc_len, _vocab, counts): ``counts`` holds one struct (token,
    cnt) per vocabulary token of the document and ``_vocab`` is the
    vocabulary map token -> idf, that of the k most widespread tokens if none
    is given.

    A document is one row, so its vocabulary counts are taken inside the row:
    its tokens are filtered against the vocabulary map and each distinct one
    is counted with array functions, so scoring needs no shuffle."""
    rows = docs.withColumn("_vocab", vocabulary_map(docs, k) if vocabulary is None else vocabulary).select(
        "doc_id", "doc_len", "_vocab",
        F.filter("tokens", lambda t: F.map_contains_key(F.col("_vocab"), t)).alias("_in"))
    counts = F.transform(
        F.array_distinct("_in"),
        lambda u: F.struct(u.alias("token"), F.size(F.filter("_in", lambda v: v == u)).alias("cnt")))
    return rows.select("doc_id", "doc_len", "_vocab", counts.alias("counts"))


def sparse_scores(docs: DataFrame, vocabulary: Mapping[str, float]) -> DataFrame:
    """(doc_id, features): each document's tf_idf as a sparse vector over the
    tokens of ``vocabulary`` (token -> idf), in its order."""
    tokens = F.array(*[F.lit(t) for t in vocabulary])
    idf = F.map_from_arrays(tokens, lit_vector(list(vocabulary.values())))
    entries = F.transform("counts", lambda c: F.struct(
        (F.array_position(tokens, c["token"]) - 1).cast("int").alias("at"),
        (c["cnt"] / F.col("doc_len") * F.element_at("_vocab", c["token"])).alias("value")))
    return vocabulary_counts(docs, vocabulary=idf).select("doc_id", sparse_vector(entries, len(vocabulary)).alias("features"))


def _scored(counted: DataFrame, entry: str) -> DataFrame:
    tf = F.col(f"{entry}.cnt") / F.col("doc_len")
    idf = F.element_at(F.col("_vocab"), F.col(f"{entry}.token"))
    return counted.select("doc_id", F.col(f"{entry}.token").alias("token"), tf.alias("tf"), idf.alias("idf"),
                          (tf * idf).alias("tf_idf"), *[c for c in counted.columns if c == "rank"])


def tf_idf(docs: DataFrame, k: int = 100) -> DataFrame:
    """(doc_id, token, tf, idf, tf_idf) for the k-token vocabulary; pairs of a
    document and a vocabulary token it lacks have no row."""
    counted = (vocabulary_counts(docs, k).select("doc_id", "doc_len", "_vocab", F.explode_outer("counts").alias("_c"))
               .filter(F.col("_c").isNotNull()))
    return _scored(counted, "_c")


def top_terms_per_doc(docs: DataFrame, n: int, k: int = 100) -> DataFrame:
    """(doc_id, rank, token, tf_idf): each document's n vocabulary tokens of
    highest tf_idf (ties by token), ranked from 1 inside the document's own
    row, so no shuffle or window is needed."""
    def score(e: Column) -> Column:
        return e["cnt"] / F.col("doc_len") * F.element_at(F.col("_vocab"), e["token"])

    def before(a: Column, b: Column) -> Column:
        return (F.when(score(a) > score(b), -1).when(score(a) < score(b), 1)
                .when(a["token"] < b["token"], -1).when(a["token"] > b["token"], 1).otherwise(0))

    counted = vocabulary_counts(docs, k)
    best = counted.select("doc_id", "doc_len", "_vocab",
                          F.posexplode_outer(F.slice(F.array_sort("counts", before), 1, n)).alias("_pos", "_c"))
    ranked = best.filter(F.col("_pos").isNotNull()).withColumn("rank", (F.col("_pos") + 1).cast("int"))
    return _scored(ranked, "_c").select("doc_id", "rank", "token", "tf_idf")


def tf_idf_full(docs: DataFrame, salt: int = DEFAULT_SALT) -> DataFrame:
    """(doc_id, token, tf, idf, tf_idf) for every token of every document.

    The document frequency table grows with the corpus, so it is not
    broadcast; the join is salted on a hash of the document id instead."""
    tf = term_frequency(docs).withColumn("_salt", F.pmod(F.xxhash64("doc_id"), F.lit(salt)).cast("int"))
    idf = (inverse_document_frequency(docs).select("token", "idf")
           .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt - 1)))))
    joined = tf.join(idf, ["token", "_salt"])
    return joined.select("doc_id", "token", "tf", "idf", (F.col("tf") * F.col("idf")).alias("tf_idf"))


def content_groups(df: DataFrame, text: str, id_col: str) -> DataFrame:
    """Rows grouped by token sequence: (key, doc_id, n_rows, ids, n_exact)
    where ``ids`` are the sorted ids and ``n_exact`` the distinct raw texts.
    Exact copies collapse first, map-side, so the second level sees one row
    per distinct raw text."""
    keyed = df.filter(F.col(text).isNotNull()).select(
        id_col, content_key(clean_text(text)).alias("key"), F.sha2(F.col(text), 256).alias("_raw"))
    exact = keyed.groupBy("key", "_raw").agg(F.count(F.lit(1)).alias("_n"), F.collect_list(id_col).alias("_ids"))
    return exact.groupBy("key").agg(
        F.sum("_n").alias("n_rows"),
        F.sort_array(F.flatten(F.collect_list("_ids"))).alias("ids"),
        F.count(F.lit(1)).alias("n_exact"),
    ).withColumn("doc_id", F.col("ids")[0])
