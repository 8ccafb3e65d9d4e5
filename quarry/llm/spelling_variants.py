"""Spelling variants: words one edit apart, grouped under their common form.

Words are found through an index of variable-length grams. A dictionary keeps
grams of 3 to 5 characters and prunes what extends a rare one, so at each
position a word has the shortest gram that is rare, or the longest. An edit
leaves a gram alone unless it falls inside it. Of any two grams that don't
overlap, one edit therefore affects at most one, and the other is found in the
neighbouring word at the same distance from its start (the left one) or its
end (the right one). So each word looks in two lists only, those of its rarest
such pair, and every word found there is verified by its edit distance.
"""

from __future__ import annotations

from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import stored

SHORTEST_GRAM, LONGEST_GRAM = 3, 5
LEAST_LENGTH = 7
FREQUENT = 1 << 17  # a gram is frequent if at least one in so many of its length is equal to it
START, END = "\x02", "\x03"  # mark the ends of a word
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, run): every maximal run of Latin letters in the whole texts,
    A-Z as a-z. NULL and empty texts have none."""
    runs = F.regexp_extract_all(F.translate(F.col(text), UPPER, LOWER), F.lit("[a-zÀ-ÿ]+"), 0)
    return docs.select(F.col(doc_id).alias("doc_id"), F.explode(runs).alias("run"))


def _marked(word: Column) -> Column:
    return F.concat(F.lit(START), word, F.lit(END))


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """Grams that the dictionary extends, with their numbers of occurrences in
    distinct words: at most ``FREQUENT`` for each length, whatever the input."""
    marked = words.select(_marked(F.col("word")).alias("w"))
    grams = [F.transform(F.sequence(F.lit(1), F.length("w") - (n - 1)), lambda at: F.substring("w", at, F.lit(n)))
             for n in range(SHORTEST_GRAM, LONGEST_GRAM + 1)]
    found = stored(marked.select(F.explode(F.flatten(F.array(*grams))).alias("gram")).groupBy("gram").agg(F.count(F.lit(1)).alias("n")), "grams")
    totals = found.groupBy(F.length("gram").alias("size")).agg(F.sum("n").alias("total"))
    often = found.withColumn("size", F.length("gram")).join(F.broadcast(totals), "size").filter(F.col("n") * FREQUENT >= F.col("total"))
    return {row["gram"]: row["n"] for row in often.select("gram", "n").toLocalIterator()}


def gram_ends(marked: str, frequent: Mapping[str, int]) -> list[int]:
    """Where the gram that starts at each position ends."""
    ends = []
    for start in range(len(marked) - SHORTEST_GRAM + 1):
        end = start + SHORTEST_GRAM
        while end < len(marked) and end - start < LONGEST_GRAM and marked[start:end] in frequent:
            end += 1
        ends.append(end)
    return ends


def rarest_pair(marked: str, ends: list[int], frequent: Mapping[str, int]) -> tuple[int, int]:
    """Starts of the two grams that don't overlap and together occur least."""
    counts = [frequent.get(marked[start:end], 0) for start, end in enumerate(ends)]
    best = None
    left, passed = 0, 0  # the rarest gram that ends by the current start; ends never fall
    for right in range(ends[0], len(ends)):
        while passed < right and ends[passed] <= right:
            left = passed if counts[passed] < counts[left] else left
            passed += 1
        found = (counts[left] + counts[right], left, right)
        best = found if best is None or found < best else best
    return best[1], best[2]


def _decomposed(words: DataFrame) -> DataFrame:
    """``words`` with ``g``: the end of each gram and the starts of the pair."""
    shared = words.sparkSession.sparkContext.broadcast(frequent_grams(words))

    @F.pandas_udf("struct<ends: array<int>, left: int, right: int>")
    def decompose(marked: pd.Series) -> pd.DataFrame:
        rows = []
        for word in marked:
            ends = gram_ends(word, shared.value)
            rows.append((ends, *rarest_pair(word, ends, shared.value)))
        return pd.DataFrame(rows, columns=["ends", "left", "right"])

    return words.withColumn("w", _marked(F.col("word"))).withColumn("g", decompose(F.col("w")))


def near_words(words: DataFrame) -> DataFrame:
    """(a, a_n, b, b_n): all pairs of words one edit apart, ``a`` before ``b``."""
    words = stored(_decomposed(words).withColumn("size", F.length("w")), "decomposed-words")

    def lists(start: Column, end: Column, size: Column) -> list[Column]:
        """Names of a gram's lists: by distance from the start and from the end."""
        gram = F.substring(F.col("w"), start + 1, end - start)
        return [F.xxhash64(gram, start, size, F.lit("start")), F.xxhash64(gram, F.col("size") - end, size, F.lit("end"))]

    grams = words.select("word", "n", "w", "size", F.posexplode("g.ends").alias("start", "stop"))
    index = grams.select("word", "n", F.explode(F.array(*lists(F.col("start"), F.col("stop"), F.col("size")))).alias("list"))
    wanted = []
    for change in (-1, 0, 1):
        for side, name in enumerate(("left", "right")):
            start = F.col(f"g.{name}")
            wanted.append(lists(start, F.get("g.ends", start), F.col("size") + change)[side])
    asked = words.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.explode(F.array(*wanted)).alias("list"))
    found = asked.join(index.select("list", F.col("word").alias("b"), F.col("n").alias("b_n")), "list").filter(
        (F.col("a") < F.col("b")) & (F.levenshtein("a", "b", 1) == 1))
    return found.select("a", "a_n", "b", "b_n").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms lead in the end. Each pass doubles the
    steps taken; as a form is many times as frequent as its word, few are
    needed."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(roots.join(further, "root", "left"), "roots")
        roots = moved.select("word", F.coalesce("further", "root").alias("root"))
        if moved.filter("further IS NOT NULL").limit(1).count() == 0:
            return roots


def group_variants(occurrences: DataFrame, word: str = "word", least_length: int = LEAST_LENGTH, least_count: int = 2,
                   ratio: int = 10) -> DataFrame:
    """One row per distinct word of at least ``least_length`` characters that
    occurs ``least_count`` times or more: its count ``n``, the number ``n_near``
    of such words one edit (insertion, deletion or replacement) away, its
    ``form`` with count ``form_n``, and its ``root``.

    The form is the most frequent of the near words (ties: the first by code
    point) if it is ``ratio`` times as frequent or more, else NULL. The root is
    where following the forms ends, the word itself if it has none.
    ``occurrences`` has a row per occurrence; NULL words don't count."""
    if least_length < SHORTEST_GRAM + LONGEST_GRAM - 2:
        raise ValueError("shorter words may have no two grams apart")
    if ratio < 2:
        raise ValueError("a form must be more frequent than its word")
    words = occurrences.select(F.col(word).alias("word")).filter(F.length("word") >= least_length)
    words = stored(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least_count), "words")
    pairs = stored(near_words(words), "near-words")
    near = pairs.select(F.col("a").alias("word"), F.struct((-F.col("b_n")).alias("less"), F.col("b").alias("form")).alias("other")).unionByName(
        pairs.select(F.col("b").alias("word"), F.struct((-F.col("a_n")).alias("less"), F.col("a").alias("form")).alias("other")))
    near = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min("other").alias("best"))
    follows = -F.col("best.less") >= F.col("n") * ratio
    found = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(follows, F.col("best.form")).alias("form"), F.when(follows, -F.col("best.less")).alias("form_n")), "forms")
    return found.join(_roots(found.filter("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
