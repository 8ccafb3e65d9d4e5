"""Jobs over raw listing export lines (``listing_lines``).

Two readings of the lines:

* The **price field** of each physical line: the line is stripped of white
  space, split at every comma, and the seventh piece from the right is the
  price. Counting from the right keeps commas inside names from shifting it.
  Quotes are not honoured, and short lines, headers and unparsable prices are
  dropped (and reported by ``bad_price_lines``). Means and variances come from
  mergeable per-chunk summaries (quarry.operators.moments).
* **Records**, rebuilt with CSV quoting honoured (quarry.sources.listings).

Each ``*_SQL`` constant states the same result in plain SQL over the tables
as views (DuckDB dialect); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.strings import WHITESPACE, decimal_from_stripped, field_from_end, parse_integer, strip_whitespace
from quarry.operators.field_profile import profile_fields
from quarry.operators.moments import cumulative_moments, merge_means, merge_moments, moment_aggs, partial_moments
from quarry.operators.nearest import nearest_points
from quarry.operators.ranking import head_rows, tail_rows, top_k
from quarry.operators.regression import fit_rescaled_gd
from quarry.operators.upsert import latest_per_key, merge_delivery
from quarry.session import run_path, source_version, work_path
from quarry.sources.listings import (
    LISTING_FIELDS, N_FIELDS, kept_records, parse_declared, parse_records, parse_unquoted, quarantined_records, record_fields,
)
from quarry.sources.tables import read_table, sink_parquet, spread, table_path

PRICE_FROM_END = 7


def listing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw lines for parsing; parsing is CPU-bound, so a scan with too few
    partitions is spread over all cores."""
    return spread(read_table(spark, data_dir, "listing_lines"))


def raw_listing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw lines as stored, for light work such as counts and top-k."""
    return read_table(spark, data_dir, "listing_lines")


def price_lines(lines: DataFrame) -> DataFrame:
    """Add ``price`` (NULL when the line is rejected) and ``reason`` ('short',
    'header', 'unparsable'; NULL when accepted)."""
    stripped = strip_whitespace("line")
    piece = field_from_end(stripped, PRICE_FROM_END)
    price = decimal_from_stripped(strip_whitespace(piece))
    reason = (F.when(piece.isNull(), F.lit("short"))
              .when(piece == "price", F.lit("header"))
              .when(price.isNull(), F.lit("unparsable")))
    return lines.withColumn("price", price).withColumn("reason", reason)


# DuckDB form of the same parse.
_WS_SQL = "'" + "".join(f"' || chr({ord(c)}) || '" for c in WHITESPACE) + "'"
_PRICE_SQL = f"""
p AS (SELECT line_id, source_file, loaded_at, string_split(trim(line, {_WS_SQL}), ',') AS parts FROM listing_lines),
q AS (SELECT *, CASE WHEN len(parts) >= 7 THEN parts[len(parts) - 6] END AS piece FROM p),
prices AS (SELECT *, CASE WHEN regexp_full_match(trim(piece, {_WS_SQL}),
                   '[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))')
                  THEN TRY_CAST(trim(piece, {_WS_SQL}) AS DOUBLE) END AS price FROM q)
"""


def bad_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line the price parse rejects, with the reason."""
    return (price_lines(listing_lines(spark, data_dir)).filter(F.col("reason").isNotNull())
            .select("line_id", "source_file", "reason"))


BAD_PRICE_LINES_SQL = f"""WITH {_PRICE_SQL}
SELECT line_id, source_file, CASE WHEN len(parts) < 7 THEN 'short' WHEN piece = 'price' THEN 'header'
                                  ELSE 'unparsable' END AS reason
FROM prices WHERE price IS NULL
"""


def price_rejects_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: its lines, the lines whose price parsed, and the
    rejected lines by reason; a broken export stands out by its share of
    rejects."""
    priced = price_lines(listing_lines(spark, data_dir))
    reason = F.col("reason")
    return priced.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(reason.isNull()).alias("n_parsed"),
        F.count_if(reason == "short").alias("n_short"),
        F.count_if(reason == "header").alias("n_header"),
        F.count_if(reason == "unparsable").alias("n_unparsable"),
    )


PRICE_REJECTS_BY_FILE_SQL = f"""WITH {_PRICE_SQL}
SELECT source_file, count(*) AS n_lines, count(price) AS n_parsed,
       count(*) FILTER (WHERE price IS NULL AND len(parts) < 7) AS n_short,
       count(*) FILTER (WHERE price IS NULL AND len(parts) >= 7 AND piece = 'price') AS n_header,
       count(*) FILTER (WHERE price IS NULL AND len(parts) >= 7 AND piece <> 'price') AS n_unparsable
FROM prices GROUP BY source_file
"""


def price_partials_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """One mergeable summary (n, mean, population variance) of the parsed
    prices per source file; a file with none has n = 0."""
    return partial_moments(price_lines(listing_lines(spark, data_dir)), "price", ["source_file"])


PRICE_PARTIALS_BY_FILE_SQL = f"""WITH {_PRICE_SQL}
SELECT source_file, count(price) AS n, avg(price) AS mean, var_pop(price) AS variance FROM prices GROUP BY source_file
"""


def listing_price_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean of the parsed prices, merged from one (n, mean)
    summary per source file."""
    partials = price_lines(listing_lines(spark, data_dir)).groupBy("source_file").agg(
        F.count("price").alias("n"), F.avg("price").alias("mean"))
    return merge_means(partials)


LISTING_PRICE_MEAN_SQL = f"WITH {_PRICE_SQL} SELECT count(price) AS n, avg(price) AS mean FROM prices"


def listing_price_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and population variance of the parsed prices, merged from
    the per-file summaries without rescanning lines."""
    return merge_moments(price_partials_by_file(spark, data_dir))


LISTING_PRICE_VARIANCE_SQL = (f"WITH {_PRICE_SQL} SELECT count(price) AS n, avg(price) AS mean, "
                              "var_pop(price) AS variance FROM prices")


def daily_price_summaries(lines: DataFrame) -> DataFrame:
    """(load_day, n, mean, variance) per calendar day of loaded_at."""
    dated = price_lines(lines.filter(F.col("loaded_at").isNotNull())).withColumn("load_day", F.to_date("loaded_at"))
    return partial_moments(dated, "price", ["load_day"])


def price_moments_cumulative_by_load_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each load day, the moments of all prices loaded that day or
    earlier. Daily summaries are stored once, then merged in day order."""
    daily = sink_parquet(daily_price_summaries(listing_lines(spark, data_dir)),
                         run_path(spark, "daily_price_summaries"), n_files=1)
    return cumulative_moments(daily, "load_day")


PRICE_MOMENTS_CUMULATIVE_BY_LOAD_DAY_SQL = f"""WITH {_PRICE_SQL},
days AS (SELECT DISTINCT CAST(loaded_at AS DATE) AS load_day FROM prices WHERE loaded_at IS NOT NULL)
SELECT d.load_day, count(p.price) AS n, avg(p.price) AS mean, var_pop(p.price) AS variance
FROM days d JOIN prices p ON CAST(p.loaded_at AS DATE) <= d.load_day
GROUP BY d.load_day
"""

# -------------------------------------------------------------- records

def listing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rebuilt record with its verdict (see quarry.sources.listings)."""
    return parse_records(listing_lines(spark, data_dir))


def parse_listings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed listing records rebuilt from the lines with quotes honoured. The
    parse is stored once with all 16 declared fields; the kept records and
    the quarantine (line_id, reason) are written as tables beside it, and the
    kept records are returned with their main fields."""
    root = run_path(spark, "listings")
    parsed = sink_parquet(parse_declared(listing_lines(spark, data_dir)), f"{root}/parsed")
    sink_parquet(quarantined_records(parsed), f"{root}/quarantine")
    kept = parsed.filter(F.col("reason").isNull()).drop("reason", "loaded_at", "n_lines")
    records = sink_parquet(kept, f"{root}/records")
    return records.select("line_id", "source_file", F.col("id").alias("listing_id"), "name", "host_id", "price",
                          "room_type", "neighbourhood_group")


def parse_listings_unquoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line mapped onto the 16 declared fields by plain comma splitting,
    after skipping the first line of each file."""
    return parse_unquoted(listing_lines(spark, data_dir)).select(
        "line_id", F.col("id").alias("listing_id"), "name", "host_id", "room_type", "price")


def _int_sql(x: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({x}, {_WS_SQL}), '[+-]?[0-9]+') THEN TRY_CAST(trim({x}, {_WS_SQL}) AS BIGINT) END"


def _dec_sql(x: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({x}, {_WS_SQL}), "
            "'[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))') "
            f"THEN coalesce(TRY_CAST(trim({x}, {_WS_SQL}) AS DOUBLE), 'nan'::DOUBLE) END")


PARSE_LISTINGS_UNQUOTED_SQL = f"""
WITH firsts AS (SELECT source_file, min(line_id) AS first_id FROM listing_lines GROUP BY source_file),
p AS (SELECT l.line_id, string_split(l.line, ',') AS f FROM listing_lines l JOIN firsts USING (source_file)
      WHERE l.line_id <> firsts.first_id)
SELECT line_id, {_int_sql('f[1]')} AS listing_id, NULLIF(f[2], '') AS name, {_int_sql('f[3]')} AS host_id,
       NULLIF(f[9], '') AS room_type, {_dec_sql('f[10]')} AS price
FROM p
"""


def listing_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """All lines, kept records, quarantined records and declared fields. Every
    line belongs to exactly one record, so the line count is the sum of the
    records' line counts and needs no second scan."""
    counts = listing_records(spark, data_dir).agg(
        F.sum("n_lines").cast("bigint").alias("n_lines"),
        F.count_if(F.col("reason").isNull()).alias("n_records"),
        F.count_if(F.col("reason").isNotNull()).alias("n_quarantined"))
    return counts.select("n_lines", "n_records", "n_quarantined", F.lit(N_FIELDS).alias("n_cols"))


def distinct_listing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct record (all parsed fields equal, NULLs equal) once, with
    the number of records having it."""
    keys = ["listing_id", "name", "host_id", "price", "room_type", "neighbourhood_group"]
    kept = kept_records(listing_records(spark, data_dir))
    return kept.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_copies"))


def top_hosts_by_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten hosts with most distinct listings, with the mean price over
    their distinct (listing, price) pairs."""
    kept = kept_records(listing_records(spark, data_dir)).filter(
        F.col("host_id").isNotNull() & F.col("listing_id").isNotNull())
    pairs = kept.select("host_id", "listing_id", "price").distinct()
    per_host = pairs.groupBy("host_id").agg(
        F.count_distinct("listing_id").alias("n_listings"), F.avg("price").alias("mean_price"))
    return top_k(per_host, [F.col("n_listings").desc(), F.col("host_id").asc()], 10)


def price_moments_by_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, mean and population variance of price per neighbourhood group and
    room type over kept records with a price."""
    kept = kept_records(listing_records(spark, data_dir)).filter(F.col("price").isNotNull())
    return kept.groupBy("neighbourhood_group", "room_type").agg(*moment_aggs("price"))


def listing_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each field of the exports with the type that all of its values fit, how
    often it is filled and its number of distinct values."""
    records = record_fields(listing_lines(spark, data_dir))
    header = F.array(*[F.lit(name) for name in LISTING_FIELDS])
    return profile_fields(records.filter(F.col("fields") != header), "fields", LISTING_FIELDS)


def suggest_listing_prices(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """A price for every current listing: the mean price of the ``k`` nearest
    other listings of its room type that have one. It fills missing prices and
    shows which listings are dear or cheap for their surroundings. Listings
    without a valid place or room type are left out."""
    def field(name: str) -> Column:
        return F.get("fields", F.lit(LISTING_FIELDS.index(name)))

    records = record_fields(listing_lines(spark, data_dir)).select(
        parse_integer(field("id")).alias("listing_id"), "line_id", "loaded_at", field("room_type").alias("room_type"),
        *[decimal_from_stripped(field(name)).alias(name) for name in ("latitude", "longitude", "price")])
    current = latest_per_key(records.filter("listing_id IS NOT NULL"), "listing_id", ["loaded_at", "line_id"])
    placed = current.filter("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND room_type <> ''")
    price = F.when(F.abs("price") < float("inf"), F.col("price"))
    listings = sink_parquet(placed.select("listing_id", "room_type", "latitude", "longitude", price.alias("price")), run_path(spark, "placed_listings"))
    near = nearest_points(listings, listings.filter("price IS NOT NULL"), "listing_id", "room_type", ["price"], k)
    found = near.groupBy("listing_id").agg(F.count(F.lit(1)).cast("int").alias("n_comparables"), F.avg("price").alias("suggested_price"),
                                           F.max("metres").alias("farthest_m"))
    return listings.join(found, "listing_id", "left").select(
        "listing_id", "price", F.coalesce("n_comparables", F.lit(0)).alias("n_comparables"), "suggested_price", "farthest_m")


PRICE_DRIVERS = ["minimum_nights", "number_of_reviews", "reviews_per_month", "calculated_host_listings_count", "availability_365"]


def listing_price_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each numeric field moves the price: the weights of a linear
    model over rescaled fields, whose intercept is the mean price. Records
    where the price or a field is not a finite number are left out; no reviews
    per month counts as 0. The model is stored."""
    fields = record_fields(listing_lines(spark, data_dir))

    def number(name: str) -> Column:
        text = F.get("fields", F.lit(LISTING_FIELDS.index(name)))
        return decimal_from_stripped(F.when(text == "", "0").otherwise(text) if name == "reviews_per_month" else text)

    rows = fields.select(*[number(name).alias(name) for name in [*PRICE_DRIVERS, "price"]])
    for name in rows.columns:
        rows = rows.filter(F.abs(name) < float("inf"))  # NaN counts as larger
    model = fit_rescaled_gd(rows, PRICE_DRIVERS, "price", 0.01, 10_000)
    model.save(spark, run_path(spark, "price_model"))
    terms = [("intercept", model.weights[0], None, None), *zip(model.terms, model.weights[1:], model.means, model.deviations)]
    return spark.createDataFrame(terms, "term string, weight double, mean double, deviation double")


# ---------------------------------------------------------------- lines

def listing_lines_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: all its lines and the range of their load times."""
    return raw_listing_lines(spark, data_dir).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"))


LISTING_LINES_PER_FILE_SQL = """
SELECT source_file, count(*) AS n_lines, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM listing_lines GROUP BY source_file
"""


def listing_head_lines(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` lines by line_id."""
    return head_rows(raw_listing_lines(spark, data_dir).select("line_id", "source_file", "line"), "line_id", n)


LISTING_HEAD_LINES_SQL = "SELECT line_id, source_file, line FROM listing_lines ORDER BY line_id LIMIT 10"


def listing_tail_lines(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The last ``n`` lines by line_id, in ascending order."""
    return tail_rows(raw_listing_lines(spark, data_dir).select("line_id", "source_file", "line"), "line_id", n)


LISTING_TAIL_LINES_SQL = "SELECT line_id, source_file, line FROM listing_lines ORDER BY line_id DESC LIMIT 10"

# --------------------------------------------------------------- upsert

SNAPSHOT_COLUMNS = ["listing_id", "line_id", "loaded_at", "host_id", "price", "room_type"]


def listing_deliveries(spark: SparkSession, data_dir: str, n_deliveries: int = 2) -> list[DataFrame]:
    """The parsed records split into deliveries by source file (a file is
    never split), as exports would arrive. The records are parsed once and
    stored, and every delivery reads the stored table."""
    records = listing_records(spark, data_dir).filter(
        F.col("reason").isNull() & F.col("listing_id").isNotNull()).select(*SNAPSHOT_COLUMNS, "source_file")
    records = sink_parquet(records, run_path(spark, "listing_deliveries"))
    bucket = F.pmod(F.xxhash64("source_file"), F.lit(n_deliveries))
    return [records.filter(bucket == i).drop("source_file") for i in range(n_deliveries)]


def listing_snapshot_upsert(spark: SparkSession, data_dir: str, n_deliveries: int = 2) -> DataFrame:
    """Keep a current listings table: merge each delivery so every listing id
    holds its latest record (greatest loaded_at, then greatest line_id)."""
    root = work_path(spark, "listing_snapshots", source_version(spark, table_path(data_dir, "listing_lines")))
    snapshot = None
    for delivery in listing_deliveries(spark, data_dir, n_deliveries):
        snapshot = merge_delivery(spark, root, delivery, "listing_id", ["loaded_at", "line_id"])
    return snapshot.select(*SNAPSHOT_COLUMNS)


def latest_listing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same table computed in one pass, without stored snapshots."""
    records = listing_records(spark, data_dir).filter(
        F.col("reason").isNull() & F.col("listing_id").isNotNull()).select(*SNAPSHOT_COLUMNS)
    return latest_per_key(records, "listing_id", ["loaded_at", "line_id"]).select(*SNAPSHOT_COLUMNS)
