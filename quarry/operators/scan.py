"""Ordered scans that stay parallel when one group is huge.

A running total "within each file, in line order" written as one window
partitioned by file sends a whole file to one task; a file holding a third of
all lines would then run on a single core. Here the order key is cut into
fixed-width blocks: each block is summarised in parallel, the block summaries
(one row per block, far fewer than rows) get their own running total, and each
row adds its block's offset to a running total inside its block. Every window
then holds at most ``block_size`` rows.

Row positions (0, 1, 2, ... in key order) use range partitioning instead: each
range partition is sorted, counted, and offset by the counts of the partitions
before it. The offsets table has one row per partition, a number the job
chooses, so it is broadcast safely. The numbered partitions are checkpointed
(written to the shared checkpoint folder) before they are counted: a second
evaluation of the range shuffle over an input whose plan adapts at run time
could draw other partition bounds, and counts taken from it would not match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 20

_AGGS = {"sum": F.sum, "max": F.max}


def segmented_scan(df: DataFrame, part: str, order: str, value: Column | str, out: str,
                   how: str = "sum", exclusive: bool = False, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out``: the running ``how`` ('sum' or 'max') of ``value`` over the
    rows of the same ``part`` in ``order`` (a BIGINT key, unique within
    ``part``), up to and including the row, or up to the row before it when
    ``exclusive``. NULL values are skipped; a sum with nothing before is 0, a
    max is NULL."""
    agg = _AGGS[how]
    val = F.col(value) if isinstance(value, str) else value
    rows = df.withColumn("_scan_v", val).withColumn("_scan_blk", F.floor(F.col(order) / F.lit(block_size)))
    blocks = rows.groupBy(part, "_scan_blk").agg(agg("_scan_v").alias("_scan_b"))
    before = Window.partitionBy(part).orderBy("_scan_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(part, "_scan_blk", agg("_scan_b").over(before).alias("_scan_off"))
    upto = -1 if exclusive else 0
    inside = Window.partitionBy(part, "_scan_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, upto)
    joined = rows.join(blocks, [part, "_scan_blk"], "inner")
    local = agg("_scan_v").over(inside)
    if how == "sum":
        total = F.coalesce(F.col("_scan_off"), F.lit(0)) + F.coalesce(local, F.lit(0))
    else:
        total = F.greatest(F.col("_scan_off"), local)
    return joined.withColumn(out, total).drop("_scan_v", "_scan_blk", "_scan_off")


def with_positions(df: DataFrame, order: str | list[str], out: str = "pos", n_parts: int | None = None) -> DataFrame:
    """Add ``out``: the 0-based position of each row in ascending ``order``
    (one column or several; together unique and never NULL), without sending
    all rows through one task."""
    spark = df.sparkSession
    n_parts = n_parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [order] if isinstance(order, str) else list(order)
    ranged = (df.repartitionByRange(n_parts, *[F.col(k) for k in keys]).sortWithinPartitions(*keys)
              .withColumn("_pos_pid", F.spark_partition_id())
              .withColumn("_pos_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_pos_pid").cast("bigint"), 33))
              .checkpoint(eager=True))
    counts = ranged.groupBy("_pos_pid").agg(F.count(F.lit(1)).alias("_pos_n"))
    every = Window.orderBy("_pos_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pos_pid", F.coalesce(F.sum("_pos_n").over(every), F.lit(0)).alias("_pos_off"))
    return (ranged.join(F.broadcast(offsets), "_pos_pid")
            .withColumn(out, F.col("_pos_off") + F.col("_pos_local"))
            .drop("_pos_pid", "_pos_local", "_pos_off"))


def row_range(df: DataFrame, pos: str, lo: int, hi: int) -> DataFrame:
    """Rows whose position lies in [lo, hi], both ends included."""
    return df.filter(F.col(pos).between(lo, hi))
