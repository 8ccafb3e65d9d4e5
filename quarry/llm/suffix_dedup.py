"""Exact removal of long repeated byte strings by distributed suffix sorting.

Sorting every suffix of a corpus would move each byte hundreds of times. Two
equal strings of ``length`` bytes, however, also agree on the anchor that a
rule over their own bytes picks inside them, so only suffixes that start at
anchors are sorted, and of those only the ones whose first ``GRAM`` bytes recur.

Each task sorts its suffixes into front-coded runs, one for each receiving
partition. There a loser tree merges the runs. It knows how long a prefix every
suffix shares with the last one written and compares only what lies behind. The
shared prefixes that come out of the merge, with hashes of the bytes before each
anchor, tell which strings around an anchor start more than once.
"""

from __future__ import annotations

import hashlib
import pickle
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

LENGTH = 200
GRAM = 64
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xBF58476D1CE4E5B9)
CHUNK = 1 << 20  # bytes searched for anchors together
GROUPS_AT_ONCE = 20_000  # merged suffixes judged together, in whole groups
RUN_BYTES = 64 << 20  # bytes of suffixes sorted into one run

_powers = np.cumprod(np.full(CHUNK, BASE, np.uint64))
_inverse = np.cumprod(np.full(CHUNK, pow(BASE, -1, 1 << 64), np.uint64))


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(31)) * MIX
    return hashes ^ hashes >> np.uint64(29)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes that start at each place; at most CHUNK bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers[:len(data)], out=sums[1:])
    count = len(data) - GRAM + 1
    return _mixed((sums[GRAM:] - sums[:-GRAM]) * _inverse[:count])


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every full window of ``width``."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def anchors(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of anchors: for every string of ``length`` bytes, the
    first of the least-hashed grams that lie inside it."""
    places, hashes, width = [], [], length - GRAM + 1
    for start in range(0, max(len(data) - length + 1, 0), CHUNK - length):
        part = np.frombuffer(data[start:start + CHUNK], np.uint8)
        if len(part) < length:
            break
        grams = gram_hashes(part)
        least = sliding_least(grams & np.uint64(0xFFFFFFFF00000000) | np.arange(len(grams), dtype=np.uint64), width)
        chosen = np.unique(least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        places.append(chosen + start)
        hashes.append(grams[chosen])
    if not places:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    places, first = np.unique(np.concatenate(places), return_index=True)
    return places, np.concatenate(hashes)[first]


def shared_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that share ``known`` bytes."""
    end, step = min(len(a), len(b)), 16
    while known < end and a[known:known + step] == b[known:known + step]:
        known = min(known + step, end)
        step *= 2
    while known < end and a[known] == b[known]:
        known += 1
    return known


class LoserTree:
    """Merges sorted runs of ``(shared, string, payload)``, where ``shared`` is
    the length of the prefix shared with the run's previous string.

    Every waiting string remembers its prefix shared with the last winner. Of
    two strings, the one that shares more comes first; only when they share
    equally much are bytes compared, from there on."""

    def __init__(self, runs: list[Iterator[tuple[int, bytes, object]]]):
        self.size = 1 << max(len(runs) - 1, 0).bit_length()
        self.runs = runs + [iter(())] * (self.size - len(runs))
        self.heads = [next(run, None) for run in self.runs]
        self.shared = [0] * self.size
        self.losers = [0] * self.size
        self.winner = self._build(1)

    def _build(self, node: int) -> int:
        if node >= self.size:
            return node - self.size
        first, self.losers[node] = self._play(self._build(2 * node), self._build(2 * node + 1))
        return first

    def _play(self, a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser then remembers what it shares with the winner."""
        if self.heads[a] is None or self.heads[b] is None:
            return (b, a) if self.heads[a] is None else (a, b)
        if self.shared[a] != self.shared[b]:
            return (a, b) if self.shared[a] > self.shared[b] else (b, a)
        left, right = self.heads[a][1], self.heads[b][1]
        known = shared_prefix(left, right, self.shared[a])
        first = known == len(left) or known < len(right) and left[known] < right[known]
        a, b = (a, b) if first else (b, a)
        self.shared[b] = known
        return a, b

    def __iter__(self) -> Iterator[tuple[int, bytes, object]]:
        while (head := self.heads[self.winner]) is not None:
            run = self.winner
            yield self.shared[run], head[1], head[2]
            self.heads[run] = following = next(self.runs[run], None)
            self.shared[run] = following[0] if following else 0
            node = run + self.size >> 1
            while node:
                run, self.losers[node] = self._play(run, self.losers[node])
                node >>= 1
            self.winner = run


def write_run(entries: list[tuple[bytes, bytes, int, int]]) -> bytes:
    """A sorted run of (suffix, bytes before it, row, place), front-coded."""
    entries.sort()
    shared, last = [], b""
    for suffix, *_ in entries:
        shared.append(shared_prefix(last, suffix, 0))
        last = suffix
    tails = [entry[0][known:] for known, entry in zip(shared, entries)]
    return zlib.compress(pickle.dumps((np.array(shared, np.uint16), tails, [e[1] for e in entries],
                         np.array([e[2] for e in entries], np.int64), np.array([e[3] for e in entries], np.int64))), 1)


def read_run(data: bytes) -> Iterator[tuple[int, bytes, tuple[bytes, int, int]]]:
    suffix = b""
    shared, tails, before, rows, places = pickle.loads(zlib.decompress(data))
    for known, tail, *payload in zip(shared.tolist(), tails, before, rows.tolist(), places.tolist()):
        suffix = suffix[:known] + tail
        yield known, suffix, tuple(payload)


def repeated_spans(merged: list[tuple[int, bytes, tuple[bytes, int, int]]], length: int) -> Iterator[tuple[int, int, int]]:
    """``(row, start, end)`` of the bytes covered by repeated strings of
    ``length`` bytes around each anchor of whole groups in sorted order.

    A string that starts ``d`` bytes before the anchor repeats if another entry
    has the same ``d`` bytes there and shares the rest of the string with it.
    Entries share the rest exactly if no shorter shared prefix lies between."""
    reach = length - GRAM
    shared = np.array([m[0] for m in merged])
    sizes = np.array([len(m[1]) for m in merged])
    before = [m[2][0] for m in merged]
    room = np.array([len(b) for b in before])
    back = np.frombuffer(b"".join(b[::-1].ljust(reach, b"\0") for b in before), np.uint8).reshape(-1, reach)
    repeats = np.zeros((len(merged), reach + 1), bool)
    left = np.zeros(len(merged), np.uint64)
    for d in range(reach + 1):
        if d:
            left = _mixed(left * np.uint64(BASE) + back[:, d - 1] + np.uint64(1))
        fits = np.flatnonzero((room >= d) & (sizes >= length - d))
        keys = (left + np.cumsum(shared < length - d).astype(np.uint64) * np.uint64(BASE))[fits]
        order = np.argsort(keys)
        same = keys[order[1:]] == keys[order[:-1]]
        repeats[fits[order[1:][same]], d] = repeats[fits[order[:-1][same]], d] = True
    edges = np.diff(np.pad(repeats, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    entry, first = np.nonzero(edges == 1)  # runs of repeating starts: d from first to last
    last = np.nonzero(edges == -1)[1] - 1
    for e, near, far in zip(entry.tolist(), first.tolist(), last.tolist()):
        _, row, place = merged[e][2]
        yield row, place - far, place - near + length


def _merged_spans(runs: list[bytes], length: int) -> Iterator[tuple[int, int, int]]:
    group: list = []
    for entry in LoserTree([read_run(r) for r in runs]):
        if entry[0] < GRAM and len(group) >= GROUPS_AT_ONCE:
            yield from repeated_spans(group, length)
            group = []
        group.append(entry)
    if group:
        yield from repeated_spans(group, length)


def _anchor_rows(docs: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [anchors((text or "").encode(), length) for text in batch["text"]]
            yield pd.DataFrame({"row": np.repeat(batch["row"].to_numpy(), [len(p) for p, _ in found]),
                                "place": np.concatenate([p for p, _ in found]),
                                "gram": np.concatenate([h for _, h in found]).view(np.int64)})

    return docs.mapInPandas(find, "row bigint, place bigint, gram bigint")


def repeated_strings(docs: DataFrame, length: int = LENGTH, partitions: int | None = None) -> DataFrame:
    """``(row, spans)`` for the texts of ``docs`` (row, text) that contain a
    string of ``length`` bytes which starts anywhere else too: the covered byte
    ranges, which may overlap. Other columns only travel along."""
    partitions = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    reach = length - GRAM
    found = _anchor_rows(docs.select("row", "text"), length)
    often = found.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("gram"))).filter("n > 1")
    places = often.groupBy("row").agg(F.collect_list("place").alias("places"))

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs: dict[int, list] = {}
        held = 0
        for batch in chain(batches, [None]):
            if batch is None or held > RUN_BYTES:
                for target, entries in runs.items():
                    yield pd.DataFrame({"target": [target], "run": [write_run(entries)]})
                runs, held = {}, 0
            if batch is None:
                return
            for row, text, starts in zip(batch["row"], batch["text"], batch["places"]):
                data = (text or "").encode()
                for at in starts.tolist():
                    suffix = data[at:at + length]
                    target = int.from_bytes(hashlib.blake2b(suffix[:GRAM], digest_size=4).digest()) % partitions
                    runs.setdefault(target, []).append((suffix, data[max(at - reach, 0):at], row, at))
                held += 2 * length * len(starts)

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs: dict[int, list[bytes]] = {}
        for batch in batches:
            for target, run in zip(batch["target"], batch["run"]):
                runs.setdefault(target, []).append(run)
        for group in runs.values():
            rows = pd.DataFrame(_merged_spans(group, length), columns=["row", "start", "end"], dtype="int64")
            yield rows.drop_duplicates()

    runs = docs.join(places, "row").mapInPandas(sort, "target int, run binary")
    spans = runs.repartition(partitions, "target").mapInPandas(merge, "row bigint, start bigint, end bigint")
    return spans.groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def remove_spans(text: Column, spans: Column) -> Column:
    """Each text as bytes without the given byte ranges, and what went: struct
    of kept, n_bytes, n_removed and n_spans (maximal removed runs)."""

    @F.pandas_udf("struct<kept: binary, n_bytes: bigint, n_removed: bigint, n_spans: bigint>")
    def run(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, ranges):
            data, kept, at, n_spans = (text or "").encode(), [], 0, 0
            for start, end in sorted((r["start"], r["end"]) for r in (() if found is None else found)):
                if start > at or not n_spans:
                    kept.append(data[at:start])
                    n_spans += 1
                at = max(at, end)
            left = b"".join(kept) + data[at:]
            rows.append((left, len(data), len(data) - len(left), n_spans))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    return run(text, spans)


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Add ``kept`` (bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` to every
    row: its text without any byte that a string of ``length`` bytes covers
    which starts anywhere else too. NULL counts as an empty text. Of repeated
    rows each is a repeat of the others, so nothing long remains of them."""
    # Both joins shuffle the same columns by the same key, so Spark moves the texts once.
    others = [F.col(f"`{c}`").alias(f"in_{i}") for i, c in enumerate(docs.columns) if c != text]
    named = docs.select(F.xxhash64(doc_id, text).alias("row"), F.col(text).alias("text"), *others)
    both = named.join(repeated_strings(named, length), "row", "left")
    back = [F.col("text" if c == text else f"in_{i}").alias(c) for i, c in enumerate(docs.columns)]
    return both.withColumn("cut", remove_spans(F.col("text"), F.col("spans"))).select(*back, "cut.*")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats in strings of 200 bytes, and a digest
    of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
