"""quarry: DataFrame jobs over raw listing exports, an artist catalogue with
multi-valued tags, hotel reviews and a regression matrix.

Every job is a function that takes DataFrames (or a session and a data folder)
and returns a DataFrame, so Spark plans, partitions and runs all of the work.

Layout:
    sources/    reading raw lines, CSV and Parquet; writing tables and folders
    functions/  column expressions (parsing, cleaning, tokenizing, vectors)
    operators/  reusable DataFrame operators (moments, ranking, tags, TF-IDF,
                regression, ordered scans, keyed upserts)
    plans/      the end-to-end jobs over the four datasets
    streaming/  Structured Streaming forms of the incremental jobs
"""

__version__ = "0.1.0"
