"""Benchmark decontamination: passages of documents that repeat benchmark items.

Passage and item are compared by characters, so changed letters count as little
as they do in the edit distance that decides. Every short string (seed) of an
item is looked up at every place of a text. Seeds that an edited copy keeps lie
on nearly the same diagonal (place in the text less place in the item), wherever
in the item the edits are; a few of them close together make a candidate. Its
common trigrams, of which d edits can spoil 3 d at most, and then the exact edit
distance decide.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

SIMILARITY = 0.8
SPARSE = 10  # bytes of an item for each seed that a copy must keep
ITEMS_AT_ONCE = 500  # items sent to the tasks together; more take further passes
AT_ONCE = 1 << 13  # passages that wait for a comparison
TOGETHER = 1 << 10  # pairs compared together
CHUNK = 1 << 18  # bytes of text searched together

FOUND = "array<struct<item_id: bigint, similarity: double>>"

# Word characters are ASCII letters and digits and everything beyond ASCII.
TO_WORDS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256))
BASE = np.uint64(0x9E3779B97F4A7C15)


def plain(text: str | None) -> bytes:
    """Lower-cased words of a text between single spaces, also at its ends."""
    return b" %s " % b" ".join((text or "").lower().encode("utf-8", "replace").translate(TO_WORDS).split())


def seed_size(length: int) -> int:
    """Bytes in a seed of an item of ``length`` bytes with a space at either end."""
    return length if length < 7 else 4 if length < 40 else 6  # below 7 any edit is too much


def strings_at(data: bytes, size: int) -> np.ndarray:
    """The ``size`` (at most 8) bytes from every place of ``data``, as numbers."""
    count = max(len(data) - size + 1, 0)
    return np.ndarray(count, "<u8", data + bytes(8), strides=(1,)) & np.uint64((1 << 8 * size) - 1)


class Pattern(NamedTuple):
    """A text to search for: for each of its characters (``chars``, in order) a
    row of ``places``, whose bits are where it stands; the last row has none."""
    length: int
    chars: np.ndarray
    places: np.ndarray


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


def pattern(text: str) -> Pattern:
    points = code_points(text)
    chars, row = np.unique(points, return_inverse=True)
    at = np.arange(len(points))
    places = np.zeros((len(chars) + 1, -(-len(points) // 64)), np.uint64)
    np.bitwise_or.at(places, (row, at // 64), np.uint64(1) << (at % 64).astype(np.uint64))
    return Pattern(len(points), chars, places)


def fewest_edits(pairs: list[tuple[Pattern, str]]) -> list[int]:
    """For each pair, the fewest edits between the pattern and any part of the text."""
    edits = [0] * len(pairs)
    order = sorted(range(len(pairs)), key=lambda i: (pairs[i][0].places.shape[1], -len(pairs[i][1])))
    for _, alike in groupby(order, key=lambda i: pairs[i][0].places.shape[1]):
        while some := list(islice(alike, TOGETHER)):
            for i, n in zip(some, _advance([pairs[i] for i in some]).tolist()):
                edits[i] = n
    return edits


def _advance(pairs: list[tuple[Pattern, str]]) -> np.ndarray:
    """The same for patterns of as many words of bits, longest text first (Myers,
    1999; all pairs advance together, one character at a time)."""
    count, words = len(pairs), pairs[0][0].places.shape[1]
    tables = {id(p): p.places for p, _ in pairs}
    first = dict(zip(tables, np.cumsum([0] + [len(t) for t in tables.values()]).tolist()))
    masks = np.ascontiguousarray(np.concatenate(list(tables.values())).T)
    rows = np.zeros((len(pairs[0][1]), count), np.int64)
    for i, (p, text) in enumerate(pairs):
        points = code_points(text)
        row = np.searchsorted(p.chars, points)
        row[p.chars[np.minimum(row, len(p.chars) - 1)] != points] = len(p.chars)
        rows[:len(row), i] = first[id(p)] + row
    lengths = np.array([len(text) for _, text in pairs])
    now = np.array([p.length for p, _ in pairs])
    best, last = now.copy(), np.uint64(1) << ((now - 1) % 64).astype(np.uint64)
    one, top, none = np.uint64(1), np.uint64(63), np.zeros(count, np.uint64)
    plus, minus = np.full((words, count), ~np.uint64(0)), np.zeros((words, count), np.uint64)
    left = np.searchsorted(-lengths, -np.arange(len(rows)))  # texts longer than each place
    for row, n in zip(rows, left.tolist()):
        more = less = none[:n]  # carried from one word of bits to the next
        for w in range(words):
            same, p, m = masks[w].take(row[:n]), plus[w, :n], minus[w, :n]
            kept = same | m
            same |= less
            zero = (((same & p) + p) ^ p) | same
            up, down = m | ~(zero | p), p & zero
            if w == words - 1:
                now[:n] += (up & last[:n]) != 0
                now[:n] -= (down & last[:n]) != 0
                up, down = up << one | more, down << one | less
            else:
                up, down, more, less = up << one | more, down << one | less, up >> top, down >> top
            np.bitwise_and(up, kept, out=m)
            np.bitwise_or(down, ~(kept | up), out=p)
        np.minimum(best[:n], now[:n], out=best[:n])
    return best


def widest_character(data: bytes) -> int:
    """Bytes that the longest character of ``data`` takes."""
    lead = 0 if data.isascii() else max(data)
    return 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)


class Item(NamedTuple):
    item_id: int
    edits: int  # that a copy may have
    data: bytes
    pattern: Pattern
    trigrams: list[str]


class Index:
    """Seeds of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], similarity: float):
        self.items: list[Item] = []
        members = defaultdict(list)
        for item_id, text in items:
            data = plain(text)
            if data.strip():
                members[seed_size(len(data))].append((len(self.items), data))
                words = data.decode("utf-8", "replace").strip()
                self.items.append(Item(item_id, int(len(words) * (1 - similarity) + 1e-9), words.encode(), pattern(words),
                                       [words[i:i + 3] for i in range(len(words) - 2)]))
        self.groups = {}
        for size, found in members.items():
            keys = [strings_at(data, size) for _, data in found]
            owner = np.repeat([item for item, _ in found], [len(k) for k in keys])
            offset = np.concatenate([np.arange(len(k)) for k in keys])
            flat = np.concatenate(keys)
            order = np.argsort(flat, kind="stable")
            seen = np.zeros(1 << 22, bool)  # most strings of a clean text stop here
            seen[flat * BASE >> np.uint64(42)] = True
            distinct, starts = np.unique(flat[order], return_index=True)
            slots = np.zeros(len(seen), np.int32)  # of strings with one slot, the last is found there
            slots[distinct * BASE >> np.uint64(42)] = np.arange(len(distinct))
            self.groups[size] = seen, slots, distinct, np.append(starts, len(flat)), owner[order], offset[order]
        lengths = np.array([len(item.data) for item in self.items], np.int64)
        self.reach = lengths // 8 + 2  # diagonals over which a copy's seeds spread
        self.needed = lengths // SPARSE + 1  # seeds among them that make a candidate

    def candidates(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        """``(item, first, last)``: between these places of ``data`` the item may start."""
        for size, (seen, slots, distinct, starts, owner, offset) in self.groups.items():
            strings = strings_at(data, size)
            slot = (strings * BASE >> np.uint64(42)).astype(np.int64)
            hit = np.flatnonzero(seen.take(slot))
            strings, key = strings[hit], slots.take(slot[hit])
            other = np.flatnonzero(distinct[key] != strings)
            key[other] = np.minimum(np.searchsorted(distinct, strings[other]), len(distinct) - 1)
            same = distinct[key] == strings
            hit, key = hit[same], key[same]
            low, counts = starts[key], starts[key + 1] - starts[key]
            # One number for item and diagonal; diagonals of different items are far apart.
            apart = 4 * (len(data) + len(owner))
            diagonal = owner * apart - offset + len(owner)
            at = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            places = np.sort(diagonal[at] + np.repeat(hit, counts))
            # The least that any item needs leaves few places to look at closely.
            least = int(self.needed[owner].min()) - 1
            start = np.flatnonzero(places[least:] - places[:len(places) - least] <= self.reach[owner].max())
            item = places[start] // apart
            final = start + self.needed[item] - 1
            inside = final < len(places)
            first, last = places[start[inside]], places[final[inside]]
            close = last - first <= self.reach[item[inside]]
            first, last = first[close], last[close]
            if not len(first):
                continue
            new = np.flatnonzero(np.concatenate([[True], first[1:] > last[:-1]]))  # overlapping ones are one
            ends = last[np.append(new[1:], len(last)) - 1]
            for start, end in zip(first[new].tolist(), ends.tolist()):
                yield start // apart, start % apart - len(owner), end % apart - len(owner)


def passages(texts: list[str | None], index: Index) -> Iterator[tuple[int, int, str]]:
    """``(text, item, passage)`` wherever an item may be in one of ``texts``."""
    data = [plain(t) for t in texts]
    bounds = np.cumsum([0] + [len(d) + 1 for d in data])
    joined = b"\n".join(data)
    for number, first, last in index.candidates(joined):
        item = index.items[number]
        slack = 4 * item.edits + 4  # an edit moves the rest by one character of up to four bytes
        widest = widest_character(item.data + joined[max(first - slack, 0):last + len(item.data) + slack])
        slack = widest * item.edits + 4
        start, end = max(first - slack, 0), min(last + len(item.data) + slack, len(joined))
        for text in range(int(np.searchsorted(bounds, start, "right")) - 1, int(np.searchsorted(bounds, end))):
            if text < len(texts):
                passage = joined[max(start, bounds[text]):min(end, bounds[text + 1] - 1)].decode("utf-8", "replace")
                there = set(map("".join, zip(passage, passage[1:], passage[2:])))
                if sum(map(there.__contains__, item.trigrams)) >= len(item.trigrams) - 3 * item.edits:
                    yield text, number, passage


def repeated_items(texts: Iterable[str | None], index: Index, similarity: float) -> list[list[tuple[int, float]]]:
    """For each text, the items that a passage of it repeats, and how closely."""
    found: list[dict[int, float]] = []

    def everywhere() -> Iterator[tuple[int, int, str]]:
        for chunk in _in_chunks(texts):
            before = len(found)
            found.extend({} for _ in chunk)
            for text, item, passage in passages(chunk, index):
                yield before + text, item, passage

    places = everywhere()
    while block := list(islice(places, AT_ONCE)):
        edits = fewest_edits([(index.items[item].pattern, passage) for _, item, passage in block])
        for (text, number, _), distance in zip(block, edits):
            item = index.items[number]
            near = 1 - distance / item.pattern.length
            if near >= max(similarity, found[text].get(item.item_id, 0)):
                found[text][item.item_id] = near
    return [sorted(f.items()) for f in found]


def _in_chunks(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    chunk, size = [], 0
    for text in texts:
        chunk.append(text)
        size += len(text or "")
        if size > CHUNK // 2:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def find_items(text: Column, items: list[tuple[int, str]], similarity: float = SIMILARITY) -> Column:
    """The benchmark items repeated in each whole text, as an array that is
    empty for a clean, NULL or empty text."""
    shared = SparkSession.active().sparkContext.broadcast(items)

    @F.pandas_udf(FOUND)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = Index(shared.value, similarity)
        for batch in batches:
            rows = repeated_items(batch, index, similarity)
            yield pd.Series([[{"item_id": i, "similarity": s} for i, s in row] for row in rows], dtype=object)

    return run(text)


def with_benchmark_items(docs: DataFrame, benchmark: DataFrame, text: str = "text", out: str = "items",
                         similarity: float = SIMILARITY) -> DataFrame:
    """Add ``out``: the items of ``benchmark`` (item_id, text) that each row's
    text repeats with an edit similarity of at least ``similarity`` over the
    whole item. Case, punctuation and white space are ignored. Items without
    words match nothing; of equal ids any may be named. The items travel in
    blocks of bounded size, each compared with every document."""
    rows = benchmark.filter("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").toLocalIterator()
    found = []
    while block := [(r["item_id"], r["text"]) for r in islice(rows, ITEMS_AT_ONCE)]:
        found.append(find_items(F.col(text), block, similarity))
    return docs.withColumn(out, F.concat(*found) if found else F.array().cast(FOUND))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that repeats a benchmark item, with the item and how
    closely the passage follows it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = with_benchmark_items(docs, read_table(spark, data_dir, "benchmark")).select("doc_id", F.explode("items").alias("i"))
    return found.select("doc_id", "i.item_id", "i.similarity")
