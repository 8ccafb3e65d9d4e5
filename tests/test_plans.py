"""Plan shape: the jobs stay in the JVM, push filters to the scan, and use
the bounded operators chosen for them."""

import pytest

from quarry.plans import artists as A
from quarry.plans import listings as L
from quarry.plans import reviews as R


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_FREE = [
    A.tag_frequencies, A.top_tags_trimmed, A.top_artists_per_top_tag, A.top_rock_artists_russia_trimmed,
    L.listing_price_variance, L.price_partials_by_file, L.bad_price_lines,
    R.review_tfidf_by_id, R.review_idf, R.review_term_frequency, R.review_length_moments_by_rating,
]


@pytest.mark.parametrize("job", PYTHON_FREE, ids=[j.__name__ for j in PYTHON_FREE])
def test_no_python_in_plan(spark, sf001, job):
    plan = physical(job(spark, sf001))
    for op in ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
               "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert op not in plan, op


def test_top_k_does_not_sort_everything(spark, sf001):
    for job in [A.top_tags_trimmed, A.top_names_rock_russia, R.tfidf_entry, L.listing_head_lines]:
        assert "TakeOrderedAndProject" in physical(job(spark, sf001)), job.__name__


def test_group_rankings_limit_before_shuffle(spark, sf001):
    assert "WindowGroupLimit" in physical(A.top_artists_per_top_tag(spark, sf001))


def test_leaders_gather_no_ties_in_one_task(spark, sf001):
    plan = physical(A.top_artists_per_country(spark, sf001))
    assert "Window" not in plan and "partial_max" in plan


def test_vocabulary_scoring_needs_no_join(spark, sf001):
    for job in [R.review_tfidf_by_id, R.review_top_terms_per_doc]:
        plan = physical(job(spark, sf001))
        assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan and "Window" not in plan


def test_country_filter_reaches_scan(spark, sf001):
    plan = physical(A.top_rock_artists_russia_trimmed(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "country_lastfm" in scan and "EqualTo(country_lastfm,Russia)" in scan
    assert "ambiguous_artist" not in scan and "mbid" not in scan
