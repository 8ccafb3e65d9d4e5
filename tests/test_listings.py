import math
from datetime import datetime

import pytest
from quarry.plans import listings as L
from conftest import assert_same_rows, duck

SQL_CASES = [
    ("bad_price_lines", L.bad_price_lines, L.BAD_PRICE_LINES_SQL),
    ("price_partials_by_file", L.price_partials_by_file, L.PRICE_PARTIALS_BY_FILE_SQL),
    ("listing_price_mean", L.listing_price_mean, L.LISTING_PRICE_MEAN_SQL),
    ("listing_price_variance", L.listing_price_variance, L.LISTING_PRICE_VARIANCE_SQL),
    ("price_moments_cumulative_by_load_day", L.price_moments_cumulative_by_load_day,
     L.PRICE_MOMENTS_CUMULATIVE_BY_LOAD_DAY_SQL),
    ("listing_lines_per_file", L.listing_lines_per_file, L.LISTING_LINES_PER_FILE_SQL),
    ("listing_head_lines", L.listing_head_lines, L.LISTING_HEAD_LINES_SQL),
    ("listing_tail_lines", L.listing_tail_lines, L.LISTING_TAIL_LINES_SQL),
    ("parse_listings_unquoted", L.parse_listings_unquoted, L.PARSE_LISTINGS_UNQUOTED_SQL),
    ("price_rejects_by_file", L.price_rejects_by_file, L.PRICE_REJECTS_BY_FILE_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, name, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir).collect(), duck(data_dir, sql))


def lines_df(spark, rows):
    # Made-up export lines for the test, including a quoted line break, a
    # doubled quote, a header repeat, a blank line and a truncated line.
    return spark.createDataFrame(rows, "line_id long, source_file string, loaded_at timestamp, line string")


HEADER = ",".join(["id", "name", "host_id", "host_name", "neighbourhood_group", "neighbourhood", "latitude",
                   "longitude", "room_type", "price", "minimum_nights", "number_of_reviews", "last_review",
                   "reviews_per_month", "calculated_host_listings_count", "availability_365"])
T0 = datetime(2024, 1, 1)


def tail(price):
    return f"h,Group , nb,1,2, Room ,{price},1,0,,,1,5"


def small_lines():
    return [
        (0, "a.csv", T0, HEADER + "\r"),
        (1, "a.csv", T0, "1,plain,7," + tail("100") + "\r"),
        (2, "a.csv", T0, '2,"comma, inside",7,' + tail("200")),
        (3, "a.csv", T0, '3,"two'),
        (4, "a.csv", T0, 'lines",8,' + tail('"1,250"')),
        (5, "a.csv", T0, '4,"say ""hi""",9,' + tail(" 85 ")),
        (6, "a.csv", T0, ""),
        (7, "a.csv", T0, "truncated,line"),
        (8, "a.csv", T0, HEADER),
        (9, "b.csv", T0, HEADER),
        (10, "b.csv", T0, "5,x,9," + tail("nan") + " \t"),
    ]


def test_unquoted_mapping(spark):
    rows = L.parse_unquoted(lines_df(spark, small_lines())).collect()
    got = {r.line_id: r for r in rows}
    assert 0 not in got and 9 not in got          # first line of each file
    assert got[8].id is None and got[8].name == "name"   # a later header stays
    assert got[2].name == '"comma' and got[2].host_id is None   # shifted by the quoted comma
    assert got[1].price == 100.0 and got[1].room_type == " Room "
    assert got[6].name is None and got[6].price is None


def test_price_lines_small_case(spark):
    # Made-up lines with the price seventh from the end, a quoted comma, a header and bad values.
    rows = [(i, "f", T0, line) for i, line in enumerate([
        "id,name,price,a,b,c,d,e,f", "1,plain,100,0,0,0,0,0,0", '2,"comma, inside",200,0,0,0,0,0,0',
        "4,missing,,0,0,0,0,0,0", "5,bad,n/a,0,0,0,0,0,0", "6,free,0,0,0,0,0,0,0", "short,line"])]
    priced = L.price_lines(lines_df(spark, rows)).orderBy("line_id").collect()
    assert [r.reason for r in priced] == ["header", None, None, "unparsable", "unparsable", None, "short"]
    assert [r.price for r in priced if r.price is not None] == [100.0, 200.0, 0.0]
