"""Readers and small helpers that the jobs build on."""

import threading

from pyspark.sql import functions as F

from quarry.functions.vectors import vector_scale_add
from quarry.operators.scan import row_range, with_positions
from quarry.sources.csv import scan_csv, scan_delimited, scan_lines

# Made-up export for the tests: a quoted comma, a quoted line break and a bad number.
EXPORT = 'id,name,price\n1,plain,100\n2,"comma, inside",200\n3,"two\nlines",300\n4,bad,n/a\n'


def write(folder, name, text):
    path = f"{folder}/{name}"
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_scan_lines_ignores_quotes(spark, scratch_dir):
    lines = scan_lines(spark, write(scratch_dir, "x.csv", EXPORT)).collect()
    assert len(lines) == 6 and lines[4].value == 'lines",300'


def test_scan_csv_honours_quotes(spark, scratch_dir):
    rows = scan_csv(spark, write(scratch_dir, "x.csv", EXPORT)).orderBy("id").collect()
    assert [r.name for r in rows] == ["plain", "comma, inside", "two\nlines", "bad"]
    assert dict(scan_csv(spark, f"{scratch_dir}/x.csv").dtypes)["id"] == "int"


def test_scan_delimited_ignores_quotes_and_nulls_bad_fields(spark, scratch_dir):
    path = write(scratch_dir, "x.csv", EXPORT)
    rows = scan_delimited(spark, path, "id int, name string, price double").collect()
    by_id = {r.id: r for r in rows if r.id is not None}
    assert by_id[1].price == 100.0
    assert by_id[2].name == '"comma' and by_id[2].price is None
    assert by_id[4].price is None


def test_row_range_is_inclusive(spark):
    df = with_positions(spark.range(20).withColumnRenamed("id", "k"), "k")
    assert sorted(r.k for r in row_range(df, "pos", 3, 6).collect()) == [3, 4, 5, 6]


def test_vector_scale_add(spark):
    df = spark.createDataFrame([([1.0, 2.0], [10.0, 20.0])], "x array<double>, y array<double>")
    assert df.select(vector_scale_add(0.5, "x", "y").alias("z")).first().z == [10.5, 21.0]
    assert df.select(F.size("x")).first()[0] == 2


def test_readers_never_miss_a_table_that_is_reloaded(spark, scratch_dir):
    from quarry.sources.tables import load_table

    old, new = spark.range(10), spark.range(20)
    load_table(spark, old, "reloaded_test", old.schema, f"{scratch_dir}/0")
    seen, failed, done = set(), [], threading.Event()

    def read():
        while not done.is_set():
            try:
                seen.add(spark.table("reloaded_test").count())
            except Exception as error:
                failed.append(error)

    reader = threading.Thread(target=read)
    reader.start()
    for turn in range(1, 13):
        load_table(spark, new if turn % 2 else old, "reloaded_test", old.schema, f"{scratch_dir}/{turn}")
    done.set()
    reader.join()
    assert not failed and seen <= {10, 20} and spark.table("reloaded_test").count() == 10
    # Other columns replace the table as a whole.
    wider = new.selectExpr("id", "'x' AS name")
    assert load_table(spark, wider, "reloaded_test", wider.schema, f"{scratch_dir}/wider").columns == ["id", "name"]
