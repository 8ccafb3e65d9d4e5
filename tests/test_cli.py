from quarry.__main__ import jobs, main


def test_every_job_is_listed():
    table = jobs()
    for name in ["tfidf_entry", "parse_listings_csv", "top_tags_trimmed", "fit_sgd_rows", "tag_counts_stream"]:
        assert name in table
    assert "listing_deliveries" not in table and "holdout_job" not in table


def test_run_writes_a_folder(spark, sf001, scratch_dir):
    assert main(["run", "top_tags_trimmed", sf001, "--out", f"{scratch_dir}/out"]) == 0
    assert spark.read.parquet(f"{scratch_dir}/out").count() == 10
