"""CSV folders: lossless export and read-back, headered reads with inferred or
declared types, and quote-blind delimited reads.

Spark's writer trims leading and trailing white space by default and its
reader turns empty quoted fields into NULL; both are switched off here, so
text with spaces, quotes, commas or line breaks comes back unchanged, and
NULL (an empty unquoted field) stays apart from the empty string ("").
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.operators.scan import with_positions

# Written for NULL: nothing. Read as NULL: an empty unquoted field. A quoted
# empty field reads as the empty string. The reader needs some nullValue that
# an empty quoted field does not equal: a random text that no data holds.
_READ_NULL = "null-6f1d2c9a84b7453e9d0c5b7a31e8f246"

WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
    "nullValue": _READ_NULL,
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, n_files: int | None = None) -> None:
    """Overwrite a CSV folder, one header line per file; fields with commas,
    quotes or line breaks are quoted and inner quotes doubled."""
    out = df.repartition(n_files) if n_files else df
    out.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a folder written by write_csv back with a declared schema."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)


def roundtrip_csv(df: DataFrame, path: str, n_files: int | None = None) -> DataFrame:
    """Write ``df`` as CSV and return it read back with its own schema."""
    write_csv(df, path, n_files)
    return read_csv(df.sparkSession, path, df.schema)


def scan_csv(spark: SparkSession, path: str, sep: str = ",", multi_line: bool = True) -> DataFrame:
    """Quoted CSV with a header and inferred types (inference runs a job)."""
    return (spark.read.option("header", True).option("inferSchema", True).option("sep", sep)
            .option("escape", '"').option("multiLine", multi_line).csv(path))


def scan_delimited(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",") -> DataFrame:
    """Delimited text against a declared schema with quotes treated as plain
    text, skipping one header line per file; bad, missing and empty fields
    become NULL."""
    return (spark.read.option("header", True).option("sep", sep).option("quote", "")
            .option("mode", "PERMISSIVE").schema(schema).csv(path))


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Physical lines of text files as ``value``, ignoring any quoting."""
    return spark.read.text(path)


def scan_matrix(spark: SparkSession, path: str, n_cols: int, sep: str = ",", header: bool = False,
                out_key: str = "row_id") -> DataFrame:
    """An all-numeric CSV (no key column) as (row_id, features ARRAY<DOUBLE>),
    row_id numbering the rows in file order from 0.

    File order is (file path, split start, reading order within the split),
    all taken at the scan, so the numbering needs no single-task pass; it is
    assigned once here, and later steps must carry row_id rather than rely on
    row order."""
    schema = ", ".join(f"c{i} double" for i in range(n_cols))
    raw = spark.read.options(sep=sep, header=header, mode="FAILFAST").schema(schema).csv(path)
    ordered = raw.select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.array(*[F.col(f"c{i}") for i in range(n_cols)]).alias("features"))
    return with_positions(ordered, ["_file", "_block", "_seq"], out=out_key).select(out_key, "features")
