"""Jobs over the music artist catalogue (``artists``).

Tag rankings follow the catalogue's own reading of ``tags_lastfm``: pieces
split at every ``;`` and not trimmed, so ``' seen live'`` (listed after
another tag) and ``'seen live'`` (listed first) are different tags. The
``_trimmed`` jobs trim the pieces, so a tag counts the same wherever it is
listed.

Each ``*_SQL`` constant states the same result in plain SQL over the tables
as views (DuckDB dialect); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from quarry.operators.ranking import arg_max_single, leaders, top_k, top_k_per_group
from quarry.operators.tags import explode_tags, rows_with_any_tag, tag_array, tag_counts, top_tags
from quarry.session import run_path
from quarry.sources.csv import roundtrip_csv
from quarry.sources.tables import create_table_as, load_table, read_table

# The catalogue's declared ten-column schema.
ARTISTS_SCHEMA = StructType([
    StructField("mbid", StringType()), StructField("artist_mb", StringType()),
    StructField("artist_lastfm", StringType()), StructField("country_mb", StringType()),
    StructField("country_lastfm", StringType()), StructField("tags_mb", StringType()),
    StructField("tags_lastfm", StringType()), StructField("listeners_lastfm", IntegerType()),
    StructField("scrobbles_lastfm", IntegerType()), StructField("ambiguous_artist", BooleanType()),
])


def artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "artists")


def _export(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Write a result as a headered CSV folder and return it read back."""
    path = run_path(df.sparkSession, "exports", name)
    return roundtrip_csv(df, path)


# ---------------------------------------------------------------- leaders

def top_artist_by_scrobbles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row tied for the most scrobbles (compared as integers), exported
    as CSV."""
    df = artists(spark, data_dir).select("artist_lastfm", F.col("scrobbles_lastfm").cast("bigint"))
    return _export(leaders(df, "scrobbles_lastfm"), data_dir, "top_artist_by_scrobbles")


TOP_ARTIST_BY_SCROBBLES_SQL = """
SELECT artist_lastfm, CAST(scrobbles_lastfm AS BIGINT) AS scrobbles_lastfm FROM artists
WHERE scrobbles_lastfm = (SELECT max(scrobbles_lastfm) FROM artists)
"""


def top_artist_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """One artist with the most scrobbles: the smallest name among the tied."""
    df = artists(spark, data_dir).select("artist_lastfm", F.col("scrobbles_lastfm").cast("bigint"))
    return arg_max_single(df, "artist_lastfm", "scrobbles_lastfm")


TOP_ARTIST_SINGLE_SQL = """
SELECT min(artist_lastfm) AS artist_lastfm, CAST(max(scrobbles_lastfm) AS BIGINT) AS scrobbles_lastfm
FROM artists WHERE scrobbles_lastfm = (SELECT max(scrobbles_lastfm) FROM artists)
"""


def top_artists_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country (as written), every row tied for its most scrobbles."""
    df = (artists(spark, data_dir).filter(F.col("country_lastfm").isNotNull())
          .select("country_lastfm", "artist_lastfm", F.col("scrobbles_lastfm").cast("bigint")))
    return leaders(df, "scrobbles_lastfm", by=["country_lastfm"])


TOP_ARTISTS_PER_COUNTRY_SQL = """
SELECT country_lastfm, artist_lastfm, CAST(scrobbles_lastfm AS BIGINT) AS scrobbles_lastfm
FROM (SELECT *, max(scrobbles_lastfm) OVER (PARTITION BY country_lastfm) AS m FROM artists
      WHERE country_lastfm IS NOT NULL) t
WHERE scrobbles_lastfm = m
"""

# ------------------------------------------------------------------- tags

_TAGS_SQL = "FROM artists, unnest(string_split(tags_lastfm, ';')) AS u(tag) WHERE tag <> ''"
_TRIMMED_TAGS_SQL = ("FROM artists, unnest(list_transform(string_split(tags_lastfm, ';'), lambda x: trim(x, ' '))) AS u(tag) "
                     "WHERE tag <> ''")


def tag_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every untrimmed tag: its occurrences and the distinct artists (mbid)
    carrying it."""
    exploded = explode_tags(artists(spark, data_dir), "tags_lastfm", keep=["mbid"])
    return exploded.groupBy("tag").agg(F.count(F.lit(1)).alias("cnt"), F.count_distinct("mbid").alias("n_artists"))


TAG_FREQUENCIES_SQL = f"SELECT tag, count(*) AS cnt, count(DISTINCT mbid) AS n_artists {_TAGS_SQL} GROUP BY tag"


def tag_frequencies_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trimmed tag and its occurrences."""
    return tag_counts(artists(spark, data_dir), "tags_lastfm", trim=True)


TAG_FREQUENCIES_TRIMMED_SQL = f"SELECT tag, count(*) AS cnt {_TRIMMED_TAGS_SQL} GROUP BY tag"


def top_lastfm_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent untrimmed tag, exported as CSV."""
    top = top_tags(artists(spark, data_dir), "tags_lastfm", 1, out="tags")
    return _export(top, data_dir, "top_lastfm_tag")


TOP_LASTFM_TAG_SQL = f"SELECT tag AS tags, count(*) AS cnt {_TAGS_SQL} GROUP BY tag ORDER BY cnt DESC, tag LIMIT 1"


def top_tags_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent trimmed tags."""
    return top_tags(artists(spark, data_dir), "tags_lastfm", 10, trim=True)


TOP_TAGS_TRIMMED_SQL = f"SELECT tag, count(*) AS cnt {_TRIMMED_TAGS_SQL} GROUP BY tag ORDER BY cnt DESC, tag LIMIT 10"


def tag_scrobble_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trimmed tag: rows carrying it and their summed listeners and
    scrobbles, each row counted once however often it lists the tag."""
    exploded = explode_tags(artists(spark, data_dir), "tags_lastfm", trim=True, distinct=True,
                            keep=["listeners_lastfm", "scrobbles_lastfm"])
    return exploded.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("listeners_lastfm").cast("bigint").alias("sum_listeners"),
        F.sum("scrobbles_lastfm").cast("bigint").alias("sum_scrobbles"),
    )


TAG_SCROBBLE_TOTALS_SQL = """
SELECT tag, count(*) AS n_rows, CAST(sum(listeners_lastfm) AS BIGINT) AS sum_listeners,
       CAST(sum(scrobbles_lastfm) AS BIGINT) AS sum_scrobbles
FROM artists, unnest(list_distinct(list_filter(list_transform(string_split(tags_lastfm, ';'), lambda x: trim(x, ' ')),
                                               lambda x: x <> ''))) AS u(tag)
GROUP BY tag
"""


def top_artists_of_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten (artist, listeners) pairs with most listeners among rows carrying
    any of the ten most frequent tags: one list overall. The top-tag list and
    the candidates are stored as tables, the answer exported as CSV."""
    df = artists(spark, data_dir)
    tables = run_path(spark, "tables")
    tag_table = create_table_as(top_tags(df, "tags_lastfm", 10).select("tag"), "top_lastfm_tags",
                                f"{tables}/top_lastfm_tags")
    candidates = create_table_as(
        rows_with_any_tag(df, "tags_lastfm", tag_table).select("artist_lastfm", "listeners_lastfm"),
        "top_tag_artists", f"{tables}/top_tag_artists")
    pairs = candidates.select("artist_lastfm", F.col("listeners_lastfm").cast("bigint")).distinct()
    best = top_k(pairs, [F.col("listeners_lastfm").desc_nulls_last(), F.col("artist_lastfm").asc_nulls_first()], 10)
    return _export(best, data_dir, "top_artists_of_top_tags")


_TOP10_TAGS_SQL = f"SELECT tag, count(*) AS cnt {_TAGS_SQL} GROUP BY tag ORDER BY cnt DESC, tag LIMIT 10"

TOP_ARTISTS_OF_TOP_TAGS_SQL = f"""
WITH top AS ({_TOP10_TAGS_SQL}),
     rows_ AS (SELECT DISTINCT a.artist_lastfm, CAST(a.listeners_lastfm AS BIGINT) AS listeners_lastfm
               FROM artists a, unnest(string_split(a.tags_lastfm, ';')) AS u(tag)
               WHERE tag IN (SELECT tag FROM top))
SELECT * FROM rows_ ORDER BY listeners_lastfm DESC NULLS LAST, artist_lastfm ASC NULLS FIRST LIMIT 10
"""


def top_names_of_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten catalogue names with most listeners among rows carrying a top-ten
    tag, each name once at its best row."""
    df = artists(spark, data_dir)
    rows = rows_with_any_tag(df, "tags_lastfm", top_tags(df, "tags_lastfm", 10))
    best = rows.groupBy("artist_mb").agg(F.max("listeners_lastfm").cast("bigint").alias("listeners_lastfm"))
    return top_k(best, [F.col("listeners_lastfm").desc_nulls_last(), F.col("artist_mb").asc_nulls_first()], 10)


TOP_NAMES_OF_TOP_TAGS_SQL = f"""
WITH top AS ({_TOP10_TAGS_SQL}),
     rows_ AS (SELECT DISTINCT a.* FROM artists a, unnest(string_split(a.tags_lastfm, ';')) AS u(tag)
               WHERE tag IN (SELECT tag FROM top))
SELECT artist_mb, CAST(max(listeners_lastfm) AS BIGINT) AS listeners_lastfm FROM rows_ GROUP BY artist_mb
ORDER BY listeners_lastfm DESC NULLS LAST, artist_mb ASC NULLS FIRST LIMIT 10
"""


def top_artists_per_top_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each of the ten most frequent tags, its ten (artist, listeners)
    pairs with most listeners."""
    df = artists(spark, data_dir)
    top = top_tags(df, "tags_lastfm", 10)
    carriers = rows_with_any_tag(df.filter(F.col("listeners_lastfm").isNotNull()), "tags_lastfm", top)
    exploded = explode_tags(carriers, "tags_lastfm", keep=["artist_lastfm", "listeners_lastfm"])
    pairs = (exploded.join(F.broadcast(top.select("tag")), "tag", "left_semi")
             .select("tag", "artist_lastfm", F.col("listeners_lastfm").cast("bigint")).distinct())
    ranked = top_k_per_group(pairs, ["tag"], [F.col("listeners_lastfm").desc(), F.col("artist_lastfm").asc_nulls_first()], 10)
    return ranked.select("tag", F.col("rank").cast("int"), "artist_lastfm", "listeners_lastfm")


TOP_ARTISTS_PER_TOP_TAG_SQL = f"""
WITH top AS ({_TOP10_TAGS_SQL}),
     pairs AS (SELECT DISTINCT tag, artist_lastfm, CAST(listeners_lastfm AS BIGINT) AS listeners_lastfm
               {_TAGS_SQL} AND listeners_lastfm IS NOT NULL AND tag IN (SELECT tag FROM top))
SELECT tag, CAST(rank AS INTEGER) AS rank, artist_lastfm, listeners_lastfm FROM (
  SELECT *, row_number() OVER (PARTITION BY tag ORDER BY listeners_lastfm DESC, artist_lastfm ASC NULLS FIRST) AS rank
  FROM pairs) t WHERE rank <= 10
"""


def _rock_in_russia(df: DataFrame, trim: bool) -> DataFrame:
    # The country filter is on a stored column, so it reaches the Parquet scan;
    # a row can only carry the tag if its tag string contains the word, so the
    # substring test drops most rows before any array is built.
    rows = df.filter((F.col("country_lastfm") == "Russia") & (F.instr("tags_lastfm", "rock") > 0))
    exploded = explode_tags(rows, "tags_lastfm", trim=trim, keep=["artist_lastfm", "artist_mb", "scrobbles_lastfm"])
    return exploded.filter(F.col("tag") == "rock")


def top_rock_artists_russia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten artists with most summed scrobbles over (row, tag) pairs tagged
    exactly 'rock' in Russia, exported as CSV."""
    summed = (_rock_in_russia(artists(spark, data_dir), trim=False)
              .groupBy("artist_lastfm").agg(F.sum("scrobbles_lastfm").cast("bigint").alias("sum_list")))
    best = top_k(summed, [F.col("sum_list").desc_nulls_last(), F.col("artist_lastfm").asc_nulls_first()], 10)
    return _export(best, data_dir, "top_rock_artists_russia")


def top_rock_artists_russia_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """As top_rock_artists_russia with trimmed tags, so rock counts wherever
    it is listed."""
    summed = (_rock_in_russia(artists(spark, data_dir), trim=True)
              .groupBy("artist_lastfm").agg(F.sum("scrobbles_lastfm").cast("bigint").alias("sum_list")))
    return top_k(summed, [F.col("sum_list").desc_nulls_last(), F.col("artist_lastfm").asc_nulls_first()], 10)


_ROCK_SUM_SQL = """
SELECT artist_lastfm, CAST(sum(scrobbles_lastfm) AS BIGINT) AS sum_list
{src} AND tag = 'rock' AND country_lastfm = 'Russia'
GROUP BY artist_lastfm ORDER BY sum_list DESC NULLS LAST, artist_lastfm ASC NULLS FIRST LIMIT 10
"""
TOP_ROCK_ARTISTS_RUSSIA_SQL = _ROCK_SUM_SQL.format(src=_TAGS_SQL)
TOP_ROCK_ARTISTS_RUSSIA_TRIMMED_SQL = _ROCK_SUM_SQL.format(src=_TRIMMED_TAGS_SQL)


def top_names_rock_russia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten catalogue names tagged exactly 'rock' in Russia, by their best
    single-row scrobbles."""
    best = (_rock_in_russia(artists(spark, data_dir), trim=False)
            .groupBy("artist_mb").agg(F.max("scrobbles_lastfm").cast("bigint").alias("scrobbles_lastfm")))
    return top_k(best, [F.col("scrobbles_lastfm").desc_nulls_last(), F.col("artist_mb").asc_nulls_first()], 10)


TOP_NAMES_ROCK_RUSSIA_SQL = f"""
SELECT artist_mb, CAST(max(scrobbles_lastfm) AS BIGINT) AS scrobbles_lastfm
{_TAGS_SQL} AND tag = 'rock' AND country_lastfm = 'Russia'
GROUP BY artist_mb ORDER BY scrobbles_lastfm DESC NULLS LAST, artist_mb ASC NULLS FIRST LIMIT 10
"""

# ------------------------------------------------------------ catalogue

def namesake_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names (as written) shared by two or more catalogue ids, with the id
    count and the listeners summed over distinct ids. Copies of a row (same
    mbid) count once."""
    distinct_ids = (artists(spark, data_dir).filter(F.col("artist_lastfm").isNotNull())
                    .select("mbid", "artist_lastfm", "listeners_lastfm").dropDuplicates(["mbid", "artist_lastfm"]))
    return (distinct_ids.groupBy("artist_lastfm")
            .agg(F.count(F.lit(1)).alias("n_mbid"), F.sum("listeners_lastfm").cast("bigint").alias("total_listeners"))
            .filter(F.col("n_mbid") >= 2))


NAMESAKE_ARTISTS_SQL = """
SELECT artist_lastfm, count(*) AS n_mbid, CAST(sum(listeners_lastfm) AS BIGINT) AS total_listeners
FROM (SELECT DISTINCT mbid, artist_lastfm, listeners_lastfm FROM artists WHERE artist_lastfm IS NOT NULL) t
GROUP BY artist_lastfm HAVING count(*) >= 2
"""


def artist_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows (repeats included) and columns of the catalogue."""
    df = artists(spark, data_dir)
    return df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("n_cols", F.lit(len(df.columns)).cast("int"))


ARTIST_TABLE_SHAPE_SQL = "SELECT count(*) AS n_rows, CAST(10 AS INTEGER) AS n_cols FROM artists"


def approx_distinct_artists_by_country(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per country (NULL its own group), a HyperLogLog++ estimate of distinct
    names. At rsd 0.01 the estimate stays well within 5% of the exact count,
    and small counts are exact."""
    return artists(spark, data_dir).groupBy("country_lastfm").agg(
        F.approx_count_distinct("artist_lastfm", rsd).cast("bigint").alias("approx_artists"))


def artists_csv_export(spark: SparkSession, data_dir: str, n_files: int | None = None) -> DataFrame:
    """The whole catalogue written as a headered CSV folder (overwritten) and
    read back with the declared schema; the rows come back unchanged."""
    df = artists(spark, data_dir).select(*[F.col(f.name).cast(f.dataType) for f in ARTISTS_SCHEMA.fields])
    path = run_path(spark, "exports", "artists_csv")
    return roundtrip_csv(df, path, n_files)


def load_artists_table(spark: SparkSession, data_dir: str, name: str = "artists") -> DataFrame:
    """(Re)create the catalog table ``name`` with the declared schema and fill
    it with every catalogue row; repeating it leaves the same rows."""
    path = run_path(spark, "tables", name)
    return load_table(spark, artists(spark, data_dir), name, ARTISTS_SCHEMA, path)


# --------------------------------------------------------- tags of an artist

def ranked_tags(df: DataFrame) -> DataFrame:
    """Each catalogue id once, with its trimmed, non-empty tags in order of
    weight, a repeated tag at its first place only."""
    pieces = F.transform(F.split("tags_lastfm", ";"), lambda t: F.trim(t))
    tags = F.array_distinct(F.filter(pieces, lambda t: t != ""))
    return df.dropDuplicates(["mbid"]).select("mbid", "artist_lastfm", tags.alias("tags"))


def artist_tags_by_weight_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist, its tags with their place (from 1) in the weight-ordered list."""
    rows = ranked_tags(artists(spark, data_dir)).select("mbid", "artist_lastfm", F.posexplode("tags").alias("pos", "tag"))
    return rows.select("mbid", "artist_lastfm", (F.col("pos") + 1).cast("int").alias("tag_rank"), "tag")


_RANKED_TAGS_SQL = """
copies AS (SELECT DISTINCT mbid, artist_lastfm, tags_lastfm FROM artists),
pieces AS (SELECT mbid, artist_lastfm, trim(unnest(string_split(tags_lastfm, ';')), ' ') AS tag,
                  generate_subscripts(string_split(tags_lastfm, ';'), 1) AS pos FROM copies),
firsts AS (SELECT mbid, artist_lastfm, tag, min(pos) AS pos FROM pieces WHERE tag <> '' GROUP BY ALL)
"""

ARTIST_TAGS_BY_WEIGHT_RANK_SQL = f"""WITH {_RANKED_TAGS_SQL}
SELECT mbid, artist_lastfm, CAST(row_number() OVER (PARTITION BY mbid ORDER BY pos) AS INT) AS tag_rank, tag FROM firsts
"""


def related_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of tags that artists carry together: how many do, and their share
    of the artists carrying either. Pairs are made inside one artist's list
    and counted before they are shuffled."""
    tags = ranked_tags(artists(spark, data_dir)).select("tags")
    totals = tags.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    pairs = (tags.select(F.explode("tags").alias("tag_a"), "tags").select("tag_a", F.explode("tags").alias("tag_b"))
             .filter("tag_a < tag_b").groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("n_artists")))
    both = (pairs.join(totals.select(F.col("tag").alias("tag_a"), F.col("n").alias("n_a")), "tag_a")
            .join(totals.select(F.col("tag").alias("tag_b"), F.col("n").alias("n_b")), "tag_b"))
    overlap = F.col("n_artists") / (F.col("n_a") + F.col("n_b") - F.col("n_artists"))
    return both.select("tag_a", "tag_b", "n_artists", overlap.alias("overlap"))


RELATED_TAGS_SQL = f"""WITH {_RANKED_TAGS_SQL},
totals AS (SELECT tag, count(*) AS n FROM firsts GROUP BY tag),
pairs AS (SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_artists
          FROM firsts a JOIN firsts b ON a.mbid = b.mbid AND a.tag < b.tag GROUP BY ALL)
SELECT tag_a, tag_b, n_artists, n_artists / (x.n + y.n - n_artists) AS overlap
FROM pairs JOIN totals x ON tag_a = x.tag JOIN totals y ON tag_b = y.tag
"""

# ------------------------------------------------------------- countries

def _not_blank(country: str) -> Column:
    return F.coalesce(F.trim(country) != "", F.lit(False))


def fill_artist_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likeliest country of artists for which neither source gives one, by
    naive Bayes on the tags of artists with a single known country. Artists
    whose tags no known artist carries are left out.

    Each artist is scored against every country; the countries are a short list
    that stays inside the artist's row."""
    rows = artists(spark, data_dir).dropDuplicates(["mbid"]).select(
        "mbid", F.trim("country_lastfm").alias("country"), F.array_distinct(tag_array("tags_lastfm", trim=True)).alias("tags"),
        (_not_blank("country_lastfm") & ~F.contains("country_lastfm", F.lit(";"))).alias("known"),
        (~_not_blank("country_lastfm") & ~_not_blank("country_mb")).alias("missing"))
    known = rows.filter("known")
    counts = known.select("country", F.explode("tags").alias("tag")).groupBy("tag", "country").agg(F.count(F.lit(1)).alias("n"))
    by_tag = counts.groupBy("tag").agg(F.collect_list(F.struct("country", F.ln(F.col("n") + 1).alias("gain"))).alias("gains"))
    sizes = known.groupBy("country").agg(F.count(F.lit(1)).alias("artists")).join(
        counts.groupBy("country").agg(F.sum("n").alias("tags")), "country", "left")
    prior = F.ln(F.col("artists") / known.agg(F.count(F.lit(1))).scalar())
    per_tag = F.ln(F.coalesce("tags", F.lit(0)) + by_tag.agg(F.count(F.lit(1))).scalar())
    countries = sizes.agg(F.collect_list(F.struct("country", prior.alias("prior"), per_tag.alias("per_tag")))).scalar()

    carried = rows.filter("missing").select("mbid", F.explode("tags").alias("tag")).join(by_tag, "tag")
    gains = carried.select("mbid", F.inline("gains")).groupBy("mbid", "country").agg(F.sum("gain").alias("gain"))
    scored = carried.groupBy("mbid").agg(F.count(F.lit(1)).alias("n_tags")).select("mbid", "n_tags", F.inline(countries))
    scored = scored.join(gains, ["mbid", "country"], "left").select(
        "mbid", "country", (F.col("prior") - F.col("n_tags") * F.col("per_tag") + F.coalesce("gain", F.lit(0.0))).alias("score"))
    best = scored.groupBy("mbid").agg(F.min(F.struct((-F.round("score", 9)).alias("less"), "country", "score")).alias("best"),
                                      F.collect_list("score").alias("scores"))
    total = F.aggregate("scores", F.lit(0.0), lambda sum_, score: sum_ + F.exp(score - F.col("best.score")))
    return best.select("mbid", "best.country", (1 / total).alias("probability"))


FILL_ARTIST_COUNTRIES_SQL = """
WITH a AS (SELECT mbid, any_value(trim(country_lastfm, ' ')) AS country, any_value(trim(country_mb, ' ')) AS other, any_value(tags_lastfm) AS tags
           FROM artists GROUP BY mbid),
t AS (SELECT DISTINCT mbid, country, other, trim(unnest(string_split(tags, ';')), ' ') AS tag FROM a),
tagged AS (SELECT * FROM t WHERE tag <> ''),
known AS (SELECT * FROM tagged WHERE country <> '' AND NOT contains(country, ';')),
sizes AS (SELECT country, count(*) AS n_c FROM a WHERE country <> '' AND NOT contains(country, ';') GROUP BY country),
n_ct AS (SELECT country, tag, count(*) AS n FROM known GROUP BY ALL),
m AS (SELECT country, n_c, coalesce((SELECT sum(n) FROM n_ct WHERE n_ct.country = sizes.country), 0) AS m_c FROM sizes),
missing AS (SELECT mbid, tag FROM tagged WHERE coalesce(country, '') = '' AND coalesce(other, '') = '' AND tag IN (SELECT tag FROM known)),
scores AS (SELECT mbid, m.country, ln(any_value(n_c) / (SELECT sum(n_c) FROM sizes))
                  + sum(ln((coalesce(n_ct.n, 0) + 1) / (m_c + (SELECT count(DISTINCT tag) FROM known)))) AS score
           FROM missing CROSS JOIN m LEFT JOIN n_ct ON n_ct.country = m.country AND n_ct.tag = missing.tag GROUP BY mbid, m.country),
ranked AS (SELECT *, row_number() OVER (PARTITION BY mbid ORDER BY round(score, 9) DESC, country) AS place,
                  exp(score - max(score) OVER (PARTITION BY mbid)) AS weight FROM scores)
SELECT mbid, min(country) FILTER (WHERE place = 1) AS country, sum(weight) FILTER (WHERE place = 1) / sum(weight) AS probability
FROM ranked GROUP BY mbid
"""
