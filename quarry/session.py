"""Session helpers: a local session for development and the shared work folder.

Jobs that write tables, CSV folders or streaming checkpoints put them under the
folder named by ``spark.checkpoint.dir``. On a cluster that setting must point
at shared storage, so a lost executor or a restarted driver finds the files.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit every job here: adaptive execution re-plans joins and
# coalesces shuffle partitions at run time, and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "quarry",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """A local session with the library's defaults, for development and tests."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in {**DEFAULT_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only on a
    local master where none is configured."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[.*\])?", master):  # "local-cluster" has executors with folders of their own
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        base = tempfile.mkdtemp(prefix="quarry-")
        spark.conf.set("spark.checkpoint.dir", base)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder, e.g. ``work_path(spark, 'exports', 'artists')``."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return "/".join([base, "quarry", *parts])


def run_path(spark: SparkSession, *parts: str) -> str:
    """A new path under the shared work folder, used by one run alone, so that
    no run overwrites files which another run's result still reads."""
    return work_path(spark, *parts, uuid.uuid4().hex[:12])


def path_exists(spark: SparkSession, path: str) -> bool:
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def source_version(spark: SparkSession, path: str) -> str:
    """Tag of an input for state that later runs continue. A folder keeps its
    tag while files are added to it; a single file gets a new one when it is
    replaced (another size or modification time)."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(found) or files.getFileStatus(found).isDirectory():
        return source_tag(path)
    status = files.getFileStatus(found)
    return source_tag(f"{path}#{status.getLen()}#{status.getModificationTime()}")


def source_tag(path: str) -> str:
    """Short stable tag for an input path, so outputs of different inputs never mix."""
    key = path if "://" in path else os.path.abspath(path)
    return hashlib.sha1(key.rstrip("/").encode()).hexdigest()[:12]
