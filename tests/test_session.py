from quarry.session import ensure_checkpoint_dir, source_tag, work_path


def test_work_paths_live_under_the_checkpoint_folder(spark):
    base = ensure_checkpoint_dir(spark).rstrip("/")
    assert work_path(spark, "exports", "x") == f"{base}/quarry/exports/x"


def test_source_tags_are_stable_and_distinct():
    assert source_tag("/data/a") == source_tag("/data/a/")
    assert source_tag("/data/a") != source_tag("/data/b")
    assert source_tag("file:///data/a") != source_tag("file:///data/b")
