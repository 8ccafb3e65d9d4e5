"""Document fingerprints: threshold-scaled sketches of word shingles.

A sketch keeps every distinct shingle hash below a fixed fraction of the hash
range, so its size follows the document's and the sketches of parts merge into
the sketch of the whole. Documents of very unequal length stay comparable: the
share of the smaller sketch found in the larger one estimates containment. A
short text would leave too few hashes below the fraction, so a sketch never
keeps fewer than the ``LEAST`` smallest (all, if the text has fewer).

Everything is a built-in Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

SHINGLE = 5
FRACTION = 16  # one hash in so many is kept
LEAST = 64
BELOW = -(1 << 63) + (1 << 64) // FRACTION
BLOCKS = 1024


def with_sketch(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: the sorted sketch of the lower-cased ``SHINGLE``-word
    shingles of the whole text. Fewer words form one shingle; a text without
    words (or NULL) has an empty sketch."""
    hashed = df.withColumn("_text", F.lower(F.btrim(F.col(text), F.lit(" \t\n\r\f\x0b"))))
    hashed = hashed.withColumn("_words", F.when(F.col("_text") != "", F.split("_text", r"\s+"))).drop("_text")
    hashed = hashed.withColumn("_words", F.transform("_words", lambda w: F.xxhash64(w)))
    starts = F.sequence(F.lit(0), F.greatest(F.size("_words") - SHINGLE, F.lit(0)))
    shingles = F.transform(starts, lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(SHINGLE)]))
    hashed = hashed.withColumn("_all", F.when(F.col("_words").isNotNull(), shingles)).drop("_words")
    hashed = hashed.withColumn("_low", F.array_distinct(F.filter("_all", lambda h: h < BELOW)))
    least = F.slice(F.sort_array(F.array_distinct("_all")), 1, LEAST)
    sketch = F.when(F.size("_low") >= LEAST, F.sort_array("_low")).otherwise(least)
    return hashed.withColumn(out, F.coalesce(sketch, F.array().cast("array<bigint>"))).drop("_all", "_low")


def known_up_to(sketch: str) -> Column:
    """The largest hash up to which a sketch is complete."""
    return F.when(F.size(sketch) < LEAST, F.lit((1 << 63) - 1)).otherwise(
        F.greatest(F.element_at(sketch, -1), F.lit(BELOW - 1)))


def with_likeness(df: DataFrame, left: str, right: str, out: str) -> DataFrame:
    """Add ``out``: the estimated share of the smaller text's shingles that the
    other has too (0 to 1), over the hashes that both sketches cover. Two empty
    sketches are alike (1); an empty one and another are not (0)."""
    df = df.withColumn("_to", F.least(known_up_to(left), known_up_to(right)))
    covered = [F.size(F.filter(side, lambda h: h <= F.col("_to"))) for side in (left, right)]
    df = df.withColumn("_least", F.least(*covered))
    share = F.size(F.array_intersect(left, right)) / F.col("_least")
    return df.withColumn(out, F.when(F.col(left) == F.col(right), 1.0).when(F.col("_least") == 0, 0.0)
                         .otherwise(share)).drop("_to", "_least")


def with_next(df: DataFrame, key: str, columns: list[str], blocks: int = BLOCKS) -> DataFrame:
    """Add ``next_<column>`` from the row that follows in descending ``key``
    (a long); after the last comes the first.

    Rows are dealt into key ranges whose upper ends are keys of the table. The
    row at the upper end of a range is also the one that follows the last row
    of the range above, so it goes to both and no range needs to look into
    another. NULL keys come last; rows with equal keys follow each other in
    the order of ``columns``."""
    quantiles = [i / blocks for i in range(1, blocks + 1)]
    found = df.agg(F.percentile_approx(key, quantiles, 10 * blocks).alias("ends"), F.max(key).alias("last")).first()
    ends = sorted({*(found["ends"] or []), found["last"]} - {None})
    steps = [1 << b for b in reversed(range(len(ends).bit_length()))]
    at = F.lit(ends).cast("array<bigint>")
    block = F.aggregate(F.array(*map(F.lit, steps)), F.lit(0),
                        lambda low, step: F.when(F.get(at, low + step - 1) < F.col(key), low + step).otherwise(low))
    placed = df.withColumn("_block", block)
    own = F.struct(F.col("_block").alias("block"), F.lit(False).alias("guest"))
    above = F.struct(((F.col("_block") + 1) % max(len(ends), 1)).alias("block"), F.lit(True).alias("guest"))
    placed = placed.withColumn("_at", F.explode(
        F.when(F.get(at, F.col("_block")) == F.col(key), F.array(own, above)).otherwise(F.array(own))))
    order = Window.partitionBy("_at.block").orderBy("_at.guest", F.desc_nulls_last(key), *columns)
    return (placed.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
            .filter(~F.col("_at.guest")).drop("_block", "_at"))


def sketch_text(sketch: str) -> Column:
    return F.array_join(F.col(sketch).cast("array<string>"), " ")


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document, of an edited form of it (its last third
    replaced by the start of the next document) and how alike they are."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = with_next(with_sketch(docs, "text", "sketch"), "doc_id", ["text", "sketch"])
    docs = docs.withColumn("n_chars", F.length("text").cast("bigint"))
    tail = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - tail),
                      F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), tail))
    docs = docs.select("doc_id", "n_chars", "sketch", F.coalesce("next_sketch", F.array()).alias("next_sketch"),
                       edited.alias("edited"))
    docs = with_sketch(docs.withColumn("edited_sha256", F.sha2("edited", 256)), "edited", "edited_sketch").drop("edited")
    docs = with_likeness(docs, "sketch", "edited_sketch", "near_edited")
    docs = with_likeness(docs, "sketch", "next_sketch", "near_next")
    return docs.select("doc_id", "n_chars", "edited_sha256", sketch_text("sketch").alias("fingerprint"),
                       sketch_text("edited_sketch").alias("edited_fingerprint"), "near_edited", "near_next")
