"""Reading the input tables and writing results as tables or folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when a scan yields fewer partitions than
    the cluster has (a small table stored as one row group). Large inputs
    split into many partitions on their own and pass through unchanged, so
    no shuffle is added where parallelism already exists."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_parquet_stream(spark: SparkSession, path: str, schema: StructType | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table as a stream. A folder is watched for new files; a single
    file is watched through a one-file glob, since the file source lists
    folders."""
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and "*" not in path:
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)


def sink_parquet(df: DataFrame, path: str, n_files: int | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite a Parquet folder, optionally with a set number of files, and
    return the folder read back (so later steps read the stored result rather
    than recomputing it)."""
    out = df.repartition(n_files) if n_files else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def catalog_name(spark: SparkSession, name: str) -> str:
    """``name`` qualified with the current database, so it always means a
    catalog table and never a temporary view of the same name."""
    return name if "." in name else f"{spark.catalog.currentDatabase()}.{name}"


def _location_table(spark: SparkSession, name: str, path: str, schema: StructType) -> DataFrame:
    """Make catalog table ``name`` hold the Parquet folder ``path``.

    A table that has these columns already only changes its location, which is
    one step in the catalog: whoever reads it meanwhile gets the old rows or the
    new ones. Any other table is dropped and created anew."""
    if spark.catalog.tableExists(name) and spark.table(name).dtypes == [(f.name, f.dataType.simpleString()) for f in schema.fields]:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{path}'")
    return spark.table(name)


def create_table_as(df: DataFrame, name: str, path: str) -> DataFrame:
    """Store a result as catalog table ``name`` and return the table. The data
    goes to a new folder ``path``, so an earlier table stays readable until the
    new one takes its place, and a new session whose catalog has forgotten the
    table can repeat the step."""
    spark = df.sparkSession
    df.write.parquet(path)
    return _location_table(spark, catalog_name(spark, name), path, spark.read.parquet(path).schema)


def load_table(spark: SparkSession, df: DataFrame, name: str, schema: StructType, path: str) -> DataFrame:
    """Replace catalog table ``name`` by one with a declared schema, filled with
    the rows of ``df`` (cast to the schema) in the new folder ``path``. Repeating
    it leaves the same rows."""
    df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields]).write.parquet(path)
    return _location_table(spark, catalog_name(spark, name), path, schema)
