import pytest
from pyspark.sql import functions as F

from quarry.operators.ranking import leaders
from quarry.operators.tags import tag_counts, top_tags
from quarry.plans import artists as A

from conftest import assert_same_rows, duck

SQL_CASES = [
    ("top_artist_by_scrobbles", A.top_artist_by_scrobbles, A.TOP_ARTIST_BY_SCROBBLES_SQL),
    ("top_artist_single", A.top_artist_single, A.TOP_ARTIST_SINGLE_SQL),
    ("top_artists_per_country", A.top_artists_per_country, A.TOP_ARTISTS_PER_COUNTRY_SQL),
    ("tag_frequencies", A.tag_frequencies, A.TAG_FREQUENCIES_SQL),
    ("tag_frequencies_trimmed", A.tag_frequencies_trimmed, A.TAG_FREQUENCIES_TRIMMED_SQL),
    ("top_lastfm_tag", A.top_lastfm_tag, A.TOP_LASTFM_TAG_SQL),
    ("top_tags_trimmed", A.top_tags_trimmed, A.TOP_TAGS_TRIMMED_SQL),
    ("tag_scrobble_totals", A.tag_scrobble_totals, A.TAG_SCROBBLE_TOTALS_SQL),
    ("top_artists_of_top_tags", A.top_artists_of_top_tags, A.TOP_ARTISTS_OF_TOP_TAGS_SQL),
    ("top_names_of_top_tags", A.top_names_of_top_tags, A.TOP_NAMES_OF_TOP_TAGS_SQL),
    ("top_artists_per_top_tag", A.top_artists_per_top_tag, A.TOP_ARTISTS_PER_TOP_TAG_SQL),
    ("top_rock_artists_russia", A.top_rock_artists_russia, A.TOP_ROCK_ARTISTS_RUSSIA_SQL),
    ("top_rock_artists_russia_trimmed", A.top_rock_artists_russia_trimmed, A.TOP_ROCK_ARTISTS_RUSSIA_TRIMMED_SQL),
    ("top_names_rock_russia", A.top_names_rock_russia, A.TOP_NAMES_ROCK_RUSSIA_SQL),
    ("namesake_artists", A.namesake_artists, A.NAMESAKE_ARTISTS_SQL),
    ("artist_table_shape", A.artist_table_shape, A.ARTIST_TABLE_SHAPE_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, name, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir).collect(), duck(data_dir, sql))


def small_artists(spark):
    # Made-up catalogue rows for the test: a float-tie pair of scrobble counts,
    # repeated and trailing-separator tags, an empty tag list and a NULL row.
    rows = [
        ("1", "A", "Russia", "rock; pop", 50, 16777217),
        ("2", "B", "Russia", "pop; rock", 40, 16777216),
        ("3", "A", "Russia", "rock", 10, 5),
        ("4", "C", "UK", "indie; pop;", 60, 7),
        ("5", "D", "UK", "", 99, 1),
        ("6", "E", None, None, None, None),
        ("7", "F", "UK", "jazz; pop", 20, 3),
    ]
    return spark.createDataFrame(
        rows, "mbid string, artist_lastfm string, country_lastfm string, tags_lastfm string, "
              "listeners_lastfm int, scrobbles_lastfm int")


def test_leader_compares_exact_integers(spark):
    out = leaders(small_artists(spark), "scrobbles_lastfm").select("artist_lastfm").collect()
    assert [r[0] for r in out] == ["A"]


def test_tags_untrimmed_and_trimmed(spark):
    df = small_artists(spark)
    assert [tuple(r) for r in top_tags(df, "tags_lastfm", 2).collect()] == [(" pop", 3), ("rock", 2)]
    assert [tuple(r) for r in top_tags(df, "tags_lastfm", 2, trim=True).collect()] == [("pop", 4), ("rock", 3)]
    # Law: trimmed counts sum to the number of non-empty trimmed pieces.
    total = tag_counts(df, "tags_lastfm", trim=True).agg(F.sum("cnt")).first()[0]
    assert total == 9


def test_csv_export_roundtrip_is_lossless(spark, data_root):
    data_dir = f"{data_root}/odd"
    back = A.artists_csv_export(spark, data_dir, n_files=3)
    src = A.artists(spark, data_dir)
    assert back.schema == A.ARTISTS_SCHEMA
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_load_table_is_idempotent(spark, sf001):
    first = A.load_artists_table(spark, sf001, name="artists_test").count()
    again = A.load_artists_table(spark, sf001, name="artists_test")
    assert again.count() == first == A.artists(spark, sf001).count()
    assert again.schema == A.ARTISTS_SCHEMA


def test_approx_distinct_within_bounds(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = {r[0]: r[1] for r in A.approx_distinct_artists_by_country(spark, data_dir).collect()}
    exact = dict(duck(data_dir, "SELECT country_lastfm, count(DISTINCT artist_lastfm) FROM artists GROUP BY 1"))
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(2 if n < 40 else 0, 0.05 * n)


def test_load_table_leaves_temp_views_alone(spark, sf001):
    A.artists(spark, sf001).limit(3).createOrReplaceTempView("artists_view_test")
    loaded = A.load_artists_table(spark, sf001, name="artists_view_test")
    assert loaded.count() == A.artists(spark, sf001).count()
    assert spark.table("artists_view_test").count() == 3
    spark.catalog.dropTempView("artists_view_test")


def test_tables_survive_a_forgotten_catalog(spark, sf001):
    first = A.top_artists_of_top_tags(spark, sf001).collect()
    loaded = A.load_artists_table(spark, sf001, name="artists_forgotten").count()
    # A new session's catalog no longer lists the tables, while their data remains.
    for name in ["top_lastfm_tags", "top_tag_artists", "artists_forgotten"]:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    assert sorted(A.top_artists_of_top_tags(spark, sf001).collect()) == sorted(first)
    assert A.load_artists_table(spark, sf001, name="artists_forgotten").count() == loaded
