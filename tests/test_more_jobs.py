"""Edge cases of running moments, leaders, tokens, searches and keyless matrices."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from quarry.functions.text import tokenize
from quarry.operators.ranking import leaders
from quarry.operators.regression import TrainingDataError
from quarry.plans import artists, regression, reviews
from quarry.sources.csv import roundtrip_csv


def test_tokens_before_other_line_ends(spark):
    texts = ["Nice hotel.\r", "Nice hotel.\u0085", "Nice hotel. ", "Nice hotel. "]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(tokenize("t").alias("x")).collect()
    assert [r.x for r in rows] == [["nice", "hotel", "\r"], ["nice", "hotel", "\u0085"], ["nice", "hotel", " "], ["nice", "hotel"]]


def test_thousands_of_tied_leaders(spark):
    rows = spark.range(5000).select("id", F.lit(9).alias("m"), F.when(F.col("id") % 2 == 0, "a").alias("g"))
    plan = leaders(rows, "m")
    assert plan.count() == 5000 and leaders(rows, "m", ["g"]).count() == 5000
    assert "Window" not in plan._jdf.queryExecution().executedPlan().toString()


def test_csv_keeps_a_lone_nul_character(spark, scratch_dir):
    rows = [(1, "\0"), (2, None), (3, "")]
    frame = spark.createDataFrame(rows, "a int, b string")
    assert sorted(map(tuple, roundtrip_csv(frame, f"{scratch_dir}/csv").collect())) == rows


@pytest.mark.parametrize("job, sql", [
    (artists.artist_tags_by_weight_rank, artists.ARTIST_TAGS_BY_WEIGHT_RANK_SQL), (artists.related_tags, artists.RELATED_TAGS_SQL),
    (artists.fill_artist_countries, artists.FILL_ARTIST_COUNTRIES_SQL), (reviews.review_phrases, reviews.REVIEW_PHRASES_SQL)])
def test_tag_jobs_match_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001).collect(), duck(sf001, sql))


def test_two_results_over_one_folder_stay_readable(spark, sf001):
    first = regression.align_features_labels(spark, sf001)
    regression.regression_errors_at_weights(spark, sf001).collect()
    assert first.count() == spark.read.parquet(os.path.join(sf001, "feature_rows.parquet")).count()


def test_matrix_rows_pair_by_position(spark, sf001, scratch_dir):
    rows = regression.scan_matrix_by_position(spark, sf001).orderBy("row_id").collect()
    lines = [[line for _, line in sorted(duck(sf001, f"SELECT line_id, line FROM {t}_lines"))] for t in ("feature", "label")]
    assert [(r.row_id, r.features, r.label) for r in rows] == [
        (i, [float(x) for x in a.split(",")], float(b)) for i, (a, b) in enumerate(zip(*lines))]
    for name, bad in (("short", [(1, "1,2"), (2, "3,4")]), ("text", [(1, "1,x")]), ("ragged", [(1, "1,2"), (2, "3")])):
        spark.createDataFrame(bad, "line_id long, line string").write.parquet(f"{scratch_dir}/{name}/feature_lines.parquet")
        spark.createDataFrame([(5, "1\r")] * (2 if name == "ragged" else 1), "line_id long, line string").write.parquet(f"{scratch_dir}/{name}/label_lines.parquet")
        with pytest.raises(TrainingDataError):
            regression.scan_matrix_by_position(spark, f"{scratch_dir}/{name}").collect()


def test_search_ignores_case_and_order_of_the_phrase(spark, sf001):
    found = reviews.review_search(spark, sf001).collect()
    assert found == reviews.review_search(spark, sf001, "BEACH the near, room quiet room").collect()
    assert 0 < len(found) <= 10 and [r.score for r in found] == sorted((r.score for r in found), reverse=True)
