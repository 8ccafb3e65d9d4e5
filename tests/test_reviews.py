import pytest
from pyspark.sql import functions as F

from quarry.functions.text import clean_text, tokenize
from quarry.operators.tfidf import documents, tf_idf
from quarry.plans import reviews as R

from conftest import assert_same_rows, duck

SQL_CASES = [
    ("clean_review_text", R.clean_review_text, R.CLEAN_REVIEW_TEXT_SQL),
    ("review_tokens", R.review_tokens, R.REVIEW_TOKENS_SQL),
    ("duplicate_review_groups", R.duplicate_review_groups, R.DUPLICATE_REVIEW_GROUPS_SQL),
    ("review_term_frequency", R.review_term_frequency, R.REVIEW_TERM_FREQUENCY_SQL),
    ("review_idf", R.review_idf, R.REVIEW_IDF_SQL),
    ("review_top_vocabulary", R.review_top_vocabulary, R.REVIEW_TOP_VOCABULARY_SQL),
    ("review_vocabulary_size", R.review_vocabulary_size, R.REVIEW_VOCABULARY_SIZE_SQL),
    ("rating_distribution", R.rating_distribution, R.RATING_DISTRIBUTION_SQL),
    ("review_length_moments_by_rating", R.review_length_moments_by_rating, R.REVIEW_LENGTH_MOMENTS_BY_RATING_SQL),
    ("review_tfidf_by_id", R.review_tfidf_by_id, R.REVIEW_TFIDF_BY_ID_SQL),
    ("review_tfidf", R.review_tfidf, R.REVIEW_TFIDF_SQL),
    ("review_tfidf_top20", R.review_tfidf_top20, R.REVIEW_TFIDF_TOP20_SQL),
    ("tfidf_entry", R.tfidf_entry, R.TFIDF_ENTRY_SQL),
    ("tfidf_full_vocabulary", R.tfidf_full_vocabulary, R.TFIDF_FULL_VOCABULARY_SQL),
    ("review_top_terms_per_doc", R.review_top_terms_per_doc, R.REVIEW_TOP_TERMS_PER_DOC_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, name, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir).collect(), duck(data_dir, sql))


def small_documents(spark):
    # Made-up reviews for the test: repeated text in other case, a leading
    # separator, punctuation only, NULL and empty text.
    rows = [(1, "Good hotel, good!"), (2, "Bad hotel."), (3, "(B&B) sleep"), (4, "GOOD hotel good"),
            (5, "!!!"), (6, None), (7, "")]
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_tokens_keep_leading_empty_and_drop_trailing(spark):
    df = small_documents(spark).select("doc_id", tokenize("text").alias("t"), clean_text("text").alias("c"))
    got = {r.doc_id: (r.t, r.c) for r in df.collect()}
    assert got[1] == (["good", "hotel", "good"], "good hotel good")
    assert got[3] == (["", "b&b", "sleep"], " b&b sleep")
    assert got[5] == ([""], "")
    assert got[7] == ([""], "")
    assert got[6] == (None, None)


def test_tfidf_identity_modes(spark):
    df = small_documents(spark).filter("doc_id <= 6")
    by_content = {(r.doc_id, r.token): r.tf_idf for r in tf_idf(documents(df, "text", "doc_id", True)).collect()}
    by_id = {(r.doc_id, r.token): r.tf_idf for r in tf_idf(documents(df, "text", "doc_id")).collect()}
    assert by_content[(1, "good")] == pytest.approx(0.924196, abs=1e-6)
    assert by_content[(1, "hotel")] == pytest.approx(0.231049, abs=1e-6)
    assert by_id[(1, "good")] == pytest.approx(0.610860, abs=1e-6)
    assert by_id[(1, "hotel")] == pytest.approx(0.170275, abs=1e-6)
    assert (4, "good") not in by_content


def test_tf_sums_to_one_per_document(spark, sf01):
    sums = R.tfidf_full_vocabulary(spark, sf01).groupBy("doc_id").agg(F.sum("tf").alias("s"))
    assert sums.filter(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_approx_distinct_tokens_within_bounds(spark, data_root):
    data_dir = f"{data_root}/odd"
    got = {(r.scope, r.rating): r.approx_tokens for r in R.approx_distinct_review_tokens(spark, data_dir).collect()}
    exact = duck(data_dir, f"""WITH {R._DOCS_SQL}
        SELECT 'rating', rating, count(DISTINCT t) FROM (SELECT rating, unnest(tokens) AS t FROM toks) GROUP BY rating
        UNION ALL SELECT 'all', NULL, count(DISTINCT t) FROM (SELECT unnest(tokens) AS t FROM toks)""")
    assert len(got) == len(exact)
    for scope, rating, n in exact:
        assert abs(got[(scope, rating)] - n) <= max(2 if n < 40 else 0, 0.05 * n)


def test_content_ids_match_for_equal_token_arrays(spark):
    df = small_documents(spark)
    from quarry.functions.text import content_id
    ids = {r.doc_id: r.c for r in df.select("doc_id", content_id(tokenize("text")).alias("c")).collect()}
    assert ids[1] == ids[4]
    assert ids[1] != ids[2]
    assert all(-1 <= v <= 2**32 - 2 for k, v in ids.items() if v is not None)


def test_reviews_csv_roundtrip_is_lossless(spark, data_root):
    data_dir = f"{data_root}/odd"
    back = R.reviews_csv_roundtrip(spark, data_dir, n_files=4)
    src = R.reviews(spark, data_dir).select("review_id", "review", "rating")
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
