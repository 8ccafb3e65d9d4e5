"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from quarry.session import work_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared work folder and
    read it back. Later steps then start from files that outlive any executor
    instead of recomputing ``df``."""
    path = work_path(df.sparkSession, "llm", f"{label}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
