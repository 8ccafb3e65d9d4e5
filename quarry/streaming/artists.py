"""Streaming tag counts over arriving artist rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.tags import tag_array
from quarry.sources.tables import read_parquet_stream, table_path
from quarry.streaming.common import batch_partition_writer, latest_by_key, run_until_caught_up, stream_paths


def tag_counts_job(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running occurrence counts of untrimmed tags over the artist rows that
    have arrived at ``source`` (a Parquet file or folder); returns the counts
    so far. Progress and counts survive a stop and restart."""
    checkpoint, output = stream_paths(spark, "tag_counts", source)
    rows = read_parquet_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    counts = rows.select(F.explode(tag_array("tags_lastfm")).alias("tag")).groupBy("tag").agg(
        F.count(F.lit(1)).alias("cnt"))
    writer = counts.writeStream.outputMode("update").foreachBatch(batch_partition_writer(output))
    run_until_caught_up(writer, checkpoint)
    return latest_by_key(spark, output, ["tag"], "tag string, cnt bigint")


def tag_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag counts kept by a stream over the artists table."""
    return tag_counts_job(spark, table_path(data_dir, "artists"))
