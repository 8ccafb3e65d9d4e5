from quarry.plans import artists as A
from quarry.plans import reviews as R
from quarry.streaming.artists import tag_counts_job
from quarry.streaming.reviews import review_idf_job, review_tfidf_job

from conftest import assert_same_rows


def deliver(df, folder, parts, order):
    """Write ``df`` as ``parts`` files, one per order-key range, and return a
    function that moves the first k of them into ``folder`` (the stream's
    source), so rows arrive in several stops."""
    staged = f"{folder}_staged"
    df.repartitionByRange(parts, order).write.mode("overwrite").parquet(staged)
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src = jvm.org.apache.hadoop.fs.Path(staged)
    fs = src.getFileSystem(conf)
    files = sorted(str(s.getPath()) for s in fs.listStatus(src) if s.getPath().getName().endswith(".parquet"))
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(folder))

    def arrive(k):
        for f in files[:k]:
            p = jvm.org.apache.hadoop.fs.Path(f)
            if fs.exists(p):
                fs.rename(p, jvm.org.apache.hadoop.fs.Path(folder + "/" + p.getName()))
    return arrive, len(files)


def test_tag_counts_stream_survives_restart(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/odd"
    src = f"{scratch_dir}/artists"
    arrive, n = deliver(A.artists(spark, data_dir), src, 5, "mbid")
    arrive(2)
    tag_counts_job(spark, src, max_files_per_trigger=1)
    arrive(n)
    got = tag_counts_job(spark, src, max_files_per_trigger=1)
    again = tag_counts_job(spark, src, max_files_per_trigger=1)
    expected = A.tag_frequencies(spark, data_dir).select("tag", "cnt")
    assert_same_rows(got.collect(), expected.collect())
    assert_same_rows(again.collect(), expected.collect())


def test_review_idf_stream_survives_restart(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/odd"
    src = f"{scratch_dir}/reviews"
    arrive, n = deliver(R.reviews(spark, data_dir), src, 3, "review_id")
    arrive(1)
    review_idf_job(spark, src, max_files_per_trigger=1)
    arrive(n)
    got = review_idf_job(spark, src, max_files_per_trigger=1)
    assert_same_rows(got.collect(), R.review_idf(spark, data_dir).collect())


def test_review_tfidf_stream_restates_scores(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/odd"
    src = f"{scratch_dir}/reviews"
    arrive, n = deliver(R.reviews(spark, data_dir), src, 3, "review_id")
    arrive(1)
    first = review_tfidf_job(spark, src, max_files_per_trigger=1).count()
    assert first > 0
    arrive(n)
    got = review_tfidf_job(spark, src, max_files_per_trigger=1)
    assert_same_rows(got.collect(), R.review_tfidf_by_id(spark, data_dir).collect())


def test_review_tfidf_stream_restates_scores_on_empty_resume(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/sf0.001"
    src = f"{scratch_dir}/reviews"
    arrive, n = deliver(R.reviews(spark, data_dir), src, 2, "review_id")
    arrive(n)
    derived = review_tfidf_job(spark, src, rewrite_scores=False)
    stored = review_tfidf_job(spark, src)
    expected = R.review_tfidf_by_id(spark, data_dir).collect()
    assert_same_rows(derived.collect(), expected)
    assert_same_rows(stored.collect(), expected)
