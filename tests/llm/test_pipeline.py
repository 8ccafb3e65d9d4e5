"""The corpus pipeline's stages on small invented rows, odd ones included."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ENGLISH = "the of and to in that was with for his they were from have this which would there their been about when people water".split()
GERMAN = "der die und nicht werden eine haben auch nach wurde über durch zwischen einer jahren unter diese wieder gegen während".split()


def prose(words, n, seed):
    pick = random.Random(seed)
    return " ".join(pick.choice(words) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, text, lang, "x", None if text is None else len(text)) for i, text, lang in rows], SCHEMA)


@pytest.fixture(scope="module")
def benchmark_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, prose(GERMAN, 40, 99)), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_language_stage(spark):
    rows = [(i, prose(ENGLISH, 80, i), "en") for i in range(20)] + [(100 + i, prose(GERMAN, 80, i), "de") for i in range(20)]
    rows += [(200, prose(ENGLISH, 50, 77), None), (201, None, "en"), (202, "", None), (203, "12 + 34", None)]
    kept = {r.doc_id for r in corpus_pipeline.known_language(spark, table(spark, rows), "").collect()}
    assert kept == {i for i, *_ in rows} - {201, 202, 203}


def test_line_stage_leaves_one_of_a_chain(spark):
    """Invented lines in which one word after the other changes: each is like its
    neighbours only."""
    words = "several visitors praised friendly service during their pleasant weekend beside quiet northern harbour towns".split()
    tail, rows = ["aaaa"] * 20, []
    for n in range(160):
        tail[n % 20] = "bcdefghi"[n // 20] * 4
        rows.append((n, " ".join(words + tail), None))
    found = corpus_pipeline.distinct_lines(spark, table(spark, rows), "").filter("text <> ''").collect()
    assert [r.doc_id for r in found] == [0]


def test_line_stage_keeps_every_row(spark):
    line = prose(ENGLISH, 30, 5)
    docs = table(spark, [(1, line + "\nmine", None), (2, "yours\n" + line, None), (3, None, None), (4, "", None), (5, line, None)])
    found = {r.doc_id: r.text for r in corpus_pipeline.distinct_lines(spark, docs, "").collect()}
    assert found == {1: line + "\nmine", 2: "yours", 3: None, 4: "", 5: ""}


def test_document_stage_tells_rows_apart(spark):
    same, other = prose(ENGLISH, 200, 1), prose(GERMAN, 200, 2)
    rows = [(1, same, None), (2, same, None), (2, other, None), (3, prose(ENGLISH, 200, 3), None), (3, prose(ENGLISH, 200, 3), None),
            (None, same, None), (None, prose(GERMAN, 200, 4), None), (8, None, None), (9, "", None)]
    kept = corpus_pipeline.distinct_documents(spark, table(spark, rows), "")
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(1, same), (2, other), (3, rows[3][1]), (None, rows[6][1]), (8, None)], key=str)


def test_benchmark_stage(spark, benchmark_dir):
    item = prose(GERMAN, 40, 99)
    docs = table(spark, [(1, prose(ENGLISH, 90, 8) + " " + item, None), (2, prose(ENGLISH, 90, 9), None), (3, None, None), (4, "", None), (4, "", None)])
    kept = corpus_pipeline.without_benchmarks(spark, docs, benchmark_dir).collect()
    assert sorted(r.doc_id for r in kept) == [2, 3, 4, 4]


def test_encoding_stage(spark):
    found = {r.doc_id: r.ids for r in corpus_pipeline.encoded(spark, table(spark, [(1, "the water", None), (2, None, None), (3, "", None)]), "").collect()}
    assert len(found[1]) == 2 and found[2] is None and found[3] == []
