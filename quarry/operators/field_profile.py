"""Types and counts of text fields, as inferred when reading a CSV file.

Each value has a flag for every type that it fits. A field's type is the first
whose flag all of its values have, which is a bitwise AND that tasks combine in
any order. The flags are read once for each distinct value. Fields travel as
(position, value) rows, so counting distinct values needs no copy of the record
for each field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.strings import DECIMAL_PATTERN, INTEGER_PATTERN

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def type_flags(value: Column) -> Column:
    """1 if the value is a BIGINT, plus 2 if it is a DOUBLE, plus 4 if a DATE."""
    fits = [value.rlike(INTEGER_PATTERN) & value.try_cast("bigint").isNotNull(), value.rlike(DECIMAL_PATTERN),
            value.rlike(DATE_PATTERN) & value.try_cast("date").isNotNull()]
    return sum(F.when(fit, 1 << bit).otherwise(0) for bit, fit in enumerate(fits))


def profile_fields(records: DataFrame, fields: str, names: Sequence[str]) -> DataFrame:
    """(position, field, type, n_values, n_distinct) for each of ``names``, from
    an array of the fields' texts in that order. Empty and NULL texts are no
    values; a field without values is a STRING."""
    values = records.select(F.posexplode_outer(fields).alias("position", "value")).filter("value <> ''")
    distinct = values.groupBy("position", "value").agg(F.count(F.lit(1)).alias("n"))
    found = distinct.withColumn("flags", type_flags(F.col("value"))).groupBy("position").agg(
        F.bit_and("flags").alias("flags"), F.sum("n").alias("n_values"), F.count(F.lit(1)).alias("n_distinct"))
    named = records.sparkSession.createDataFrame(list(enumerate(names)), "position int, field string")
    fits = [(F.col("flags").bitwiseAND(F.lit(1 << bit)) != 0, name) for bit, name in enumerate(["BIGINT", "DOUBLE", "DATE"])]
    kind = F.when(fits[0][0], fits[0][1]).when(fits[1][0], fits[1][1]).when(fits[2][0], fits[2][1]).otherwise("STRING")
    return named.join(found, "position", "left").select(
        (F.col("position") + 1).cast("int").alias("position"), "field", kind.alias("type"),
        F.coalesce("n_values", F.lit(0)).alias("n_values"), F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"))
