"""Alignment of two tokenizers over whole texts: a byte-level BPE and a piece BPE.

Both split the same bytes, so their tokens are aligned by merging the two lists
of token ends. Many texts are merged at once: one NumPy vector holds a pair of
pointers for each of them, and every step moves all pairs on by one. A step
links the two tokens that its pair points at and marks a cut where both end.
Finished pairs leave the vector. Long texts get a pair for every ``STRETCH``
bytes, so none of them is left to step alone.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from quarry.llm.byte_bpe import SPLIT, byte_characters, read_definition
from quarry.llm.common import stored
from quarry.sources.tables import read_table

STRETCH = 512  # bytes of text that one pair of pointers covers
CHUNK = 1 << 21  # characters of text that a task holds as tokens at a time
REMEMBERED_WORDS = 400_000  # words kept between chunks, to bound a task's memory
COMMON_PAIRS = 1 << 20  # most id pairs whose counts are sent to every task

# A piece never runs on into a space, so these parts are encoded separately.
# The piece vocabulary writes a space as U+2581 and cannot tell the two apart.
SPACED = re.compile("[ ▁]+[^ ▁]*")


class Tokens(NamedTuple):
    ids: np.ndarray
    ends: np.ndarray  # past-the-last byte of each token, counted over all texts
    counts: np.ndarray  # tokens of each text


class Words:
    """Token ids of words, each encoded once and kept as a slice of one array.

    ``encode`` takes a list of words and returns, for each, its ids, or None
    if their bytes don't give the word back."""

    def __init__(self, split: Callable[[str], list[str]], encode: Callable[[list[str]], list[list[int] | None]],
                 sizes: np.ndarray):
        self.split, self.encode, self.sizes = split, encode, sizes
        self.forget()

    def forget(self) -> None:
        self.codes: dict[str, int] = {}
        self.ids, self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def learn(self, words: list[str]) -> None:
        found = self.encode(words)
        lengths = np.array([-1 if ids is None else len(ids) for ids in found], np.int64)
        size = np.maximum(lengths, 0)
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(size) - size])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, np.array([i for ids in found for i in ids or ()], np.int64)])
        self.codes.update(zip(words, range(len(self.codes), len(self.codes) + len(words))))

    def read(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Codes of all words of the texts, and the number of words of each."""
        if len(self.codes) > REMEMBERED_WORDS:
            self.forget()
        words, counts = [], []
        for text in texts:
            part = self.split(text)
            words += part
            counts.append(len(part))
        new = set(words).difference(self.codes)
        if new:
            self.learn(list(new))
        return np.fromiter(map(self.codes.__getitem__, words), np.int64, len(words)), np.array(counts, np.int64)

    def tokens(self, codes: np.ndarray, counts: np.ndarray) -> Tokens:
        lengths = self.lengths[codes]
        upto = np.cumsum(lengths)
        total = int(upto[-1]) if len(upto) else 0
        ids = self.ids[np.repeat(self.starts[codes] - (upto - lengths), lengths) + np.arange(total)]
        return Tokens(ids, np.cumsum(self.sizes[ids]), _sums(lengths, counts))


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``, ``counts`` long each."""
    upto = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(counts)
    return upto[ends] - upto[ends - counts]


def merge_ends(a_ends: np.ndarray, b_ends: np.ndarray, stretch: int = STRETCH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions ``(a, b)`` of all tokens that share a byte, and whether both
    end there. Both lists rise strictly and end at the same byte. The order of
    the links is that of the steps, not of the text."""
    if not len(a_ends):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    last = int(a_ends[-1])
    low = np.arange(0, last, stretch)
    high = np.minimum(low + stretch, last)
    a, b = np.searchsorted(a_ends, low, "right"), np.searchsorted(b_ends, low, "right")
    a_ends, b_ends = np.append(a_ends, last + 1), np.append(b_ends, last + 1)
    links = []
    while len(a):
        ends_a, ends_b = a_ends[a], b_ends[b]
        going = np.minimum(ends_a, ends_b) <= high
        if not going.all():
            a, b, high, ends_a, ends_b = a[going], b[going], high[going], ends_a[going], ends_b[going]
        links.append((a, b, ends_a == ends_b))
        a, b = a + (ends_a <= ends_b), b + (ends_b <= ends_a)
    return tuple(np.concatenate(part) for part in zip(*links))


class Alignment(NamedTuple):
    kept: np.ndarray  # whether each text has tokens
    a: Tokens
    b: Tokens
    links: tuple[np.ndarray, np.ndarray]  # positions in a and b
    a_last: np.ndarray  # whether each token is the last of its group
    b_last: np.ndarray


class Aligner:
    """Both tokenizers with the words that they have seen."""

    def __init__(self, definition: str, model: bytes):
        self.bytes_bpe = Tokenizer.from_str(definition)
        self.bytes_bpe.encode_special_tokens = True  # their strings in a text are ordinary text
        self.bytes_bpe.no_truncation()
        self.bytes_bpe.no_padding()
        self.bytes_bpe.pre_tokenizer = ByteLevel(add_prefix_space=False, trim_offsets=False, use_regex=False)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        to_byte = byte_characters()
        special = {t["id"] for t in json.loads(definition).get("added_tokens", [])}
        vocabulary = self.bytes_bpe.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for piece, i in vocabulary.items():
            self.a_bytes[i] = piece.encode() if i in special else bytes(to_byte[c] for c in piece)
        if len({t for t in self.a_bytes if len(t) == 1}) < 256:
            raise ValueError("the byte-level vocabulary lacks a byte, so it cannot give every text back")
        self.b_bytes = [self._piece_bytes(i) for i in range(self.pieces.get_piece_size())]
        self.a = Words(SPLIT.findall, self._encode_bytes, np.array([len(t) for t in self.a_bytes]))
        self.b = Words(SPACED.findall, self._encode_pieces, np.array([len(t) for t in self.b_bytes]))
        # Each id as text with what follows it: a comma, the bar between the two sides, a semicolon or nothing.
        self.written = [f"{i}{after}" for n in (len(self.a_bytes), len(self.b_bytes)) for i in range(n) for after in (",", "|", ";", "")]

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def _encode_bytes(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.bytes_bpe.encode_batch_fast(words, add_special_tokens=False)]

    def _encode_pieces(self, words: list[str]) -> list[list[int] | None]:
        # The model adds the first space, but not to an empty text.
        found = [ids or [self.pieces.piece_to_id("▁")] for ids in self.pieces.encode([word[1:] for word in words], num_threads=1)]
        return [ids if b"".join(map(self.b_bytes.__getitem__, ids)) == word.encode() else None for ids, word in zip(found, words)]

    def align(self, texts: list[str | None]) -> Alignment:
        """Align both tokenizations of a space and each text. Texts that are
        NULL or empty, or that a tokenizer does not give back byte for byte,
        have no tokens."""
        spaced = [f" {text}" if text else "" for text in texts]
        (a_codes, a_counts), (b_codes, b_counts) = self.a.read(spaced), self.b.read(spaced)
        lost = _sums(self.a.lengths[a_codes] < 0, a_counts) + _sums(self.b.lengths[b_codes] < 0, b_counts)
        kept = (lost == 0) & (a_counts > 0)
        a = self.a.tokens(a_codes[np.repeat(kept, a_counts)], np.where(kept, a_counts, 0))
        b = self.b.tokens(b_codes[np.repeat(kept, b_counts)], np.where(kept, b_counts, 0))
        at_a, at_b, cut = merge_ends(a.ends, b.ends)
        a_last, b_last = np.zeros(len(a.ids), bool), np.zeros(len(b.ids), bool)
        a_last[at_a[cut]] = True
        b_last[at_b[cut]] = True
        return Alignment(kept, a, b, (at_a, at_b), a_last, b_last)

    def groups(self, found: Alignment) -> list[str]:
        """Each text's groups between cuts as ``a1,a2|b1;a3|b2,b3``."""
        a, b = found.a, found.b
        a_group, b_group = np.cumsum(found.a_last) - found.a_last, np.cumsum(found.b_last) - found.b_last
        a_upto, b_upto = np.flatnonzero(found.a_last) + 1, np.concatenate([[0], np.flatnonzero(found.b_last) + 1])
        codes = np.zeros(len(a.ids) + len(b.ids), np.int64)
        codes[np.arange(len(a.ids)) + b_upto[a_group]] = a.ids * 4 + found.a_last
        after = found.b_last * 2
        after[np.cumsum(b.counts)[b.counts > 0] - 1] = 3
        codes[np.arange(len(b.ids)) + a_upto[b_group]] = (len(self.a_bytes) + b.ids) * 4 + after
        ends = np.cumsum(a.counts + b.counts)
        return ["".join(map(self.written.__getitem__, codes[start:end].tolist()))
                for start, end in zip(ends - a.counts - b.counts, ends)]

    def pair_counts(self, found: Alignment) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, pair, links): how often each text links each pair of ids. A
        pair is the first id times the second vocabulary's size plus the second."""
        text = np.repeat(np.arange(len(found.kept)), found.a.counts)[found.links[0]]
        width = len(self.b_bytes)
        size = len(self.a_bytes) * width
        keys, links = np.unique(text * size + found.a.ids[found.links[0]] * width + found.b.ids[found.links[1]], return_counts=True)
        return keys // size, keys % size, links


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
    return Aligner(definition, model)


def _chunks(texts: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """Consecutive texts of together about ``CHUNK`` characters, with the
    position of the first."""
    start, size, chunk = 0, 0, []
    for at, text in enumerate(texts):
        chunk.append(text.as_py())
        size += len(chunk[-1] or "")
        if size >= CHUNK:
            yield start, chunk
            start, size, chunk = at + 1, 0, []
    if chunk:
        yield start, chunk


PAIRS = pa.list_(pa.struct([("pair", pa.int64()), ("links", pa.int32())]))
ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<struct<pair: bigint, links: int>>"


def aligned_texts(docs: DataFrame, doc_id: str, text: str, definition: str, model: bytes) -> DataFrame:
    """Per row of ``docs``: its id, numbers of tokens, groups and links, the
    digest of its groups, and how often it links each pair of ids."""
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        for batch in batches:
            for start, texts in _chunks(batch.column(1)):
                found = aligner.align(texts)
                owner, pairs, links = aligner.pair_counts(found)
                digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in aligner.groups(found)]
                offsets = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
                items = pa.StructArray.from_arrays([pa.array(pairs), pa.array(links.astype(np.int32))], ["pair", "links"])
                per_link = np.bincount(np.repeat(np.arange(len(texts)), found.a.counts)[found.links[0]], minlength=len(texts))
                columns = [batch.column(0).slice(start, len(texts)), found.a.counts, found.b.counts, _sums(found.a_last, found.a.counts),
                           per_link, digests, pa.ListArray.from_arrays(pa.array(offsets), items)]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                                                 ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs"])

    return docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, "doc_id long, " + ALIGNED)


def align_tokenizers(docs: DataFrame, definition: str, model: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of ``docs`` with its alignment and how typical its links are.

    ``n_best`` counts the links whose pair of ids is linked most often in the
    corpus among all pairs with the same piece; ``count_sum`` adds up, over the
    links, how often their pair is linked in the corpus. NULL and empty texts,
    and texts that a tokenizer cannot give back, have zeros. Repeated rows and
    NULL ids are rows like others.

    Pairs with at least one in ``COMMON_PAIRS`` of all links are so few that
    every task gets their counts; the links of rarer ones go through a join."""
    rows = stored(aligned_texts(docs, doc_id, text, definition, model).withColumn("row", F.monotonically_increasing_id()), "aligned")
    links = rows.select("row", F.inline("pairs")).withColumn("links", F.col("links").cast("bigint"))
    counts = stored(links.groupBy("pair").agg(F.sum("links").alias("n")), "pair-counts")
    width = sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()
    piece = F.col("pair") % width
    highest = counts.groupBy(piece.alias("piece")).agg(F.max("n").alias("most"))  # at most a row per piece
    counts = counts.withColumn("piece", piece).join(F.broadcast(highest), "piece").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    common = F.col("n") * COMMON_PAIRS >= total
    parts = [links.join(F.broadcast(counts.filter(common)), "pair"),
             links.join(F.broadcast(counts.filter(common).select("pair")), "pair", "left_anti").join(counts.filter(~common), "pair")]
    typical = [part.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
                                       F.sum(F.col("links") * F.col("n")).alias("count_sum")) for part in parts]
    sums = typical[0].unionByName(typical[1]).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's alignment between the 50k byte-level vocabulary and the
    32k piece vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return align_tokenizers(read_table(spark, data_dir, "documents"), read_definition(os.path.join(folder, "byte_bpe_50k.json")), model)
