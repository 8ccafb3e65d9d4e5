"""Byte-level BPE encoding and decoding of whole texts.

The tokenizer maps every UTF-8 byte to a printable character and merges
those; decoding reverses that table. A character whose bytes are split over
several tokens comes back whole because the bytes are joined before they are
read as text. The vocabulary is read once on Spark's driver and sent to the
tasks, so executors need no copy of the file.
"""

from __future__ import annotations

import hashlib
import json
import os
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from quarry.sources.tables import read_table

# The split pattern that the vocabulary was built with; its matches cover every text.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Words kept between texts, to bound a task's memory; results don't depend on it.
REMEMBERED_WORDS = 300_000

ENCODED = "struct<ids: array<int>, starts: array<int>, ends: array<int>>"


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte: printable Latin-1
    bytes stand for themselves, the rest take the code points from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Word(NamedTuple):
    ids: list[int]
    ids_text: str  # the decimal ids joined by one space
    data: bytes  # what the ids decode to


class ByteBpe:
    """A byte-level BPE vocabulary in the ``tokenizers`` JSON format.

    Each match of the split pattern is encoded by itself, so a word's tokens
    are the same wherever it stands: every new word goes through the tokenizer
    once and is remembered."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, trim_offsets=False, use_regex=False)
        self.words: dict[str, Word] = {}
        to_byte = byte_characters()
        special = {t["id"] for t in json.loads(definition).get("added_tokens", [])}
        self.pieces: dict[int, bytes] = {
            i: piece.encode() if i in special else bytes(to_byte[c] for c in piece)
            for piece, i in self.tokenizer.get_vocab().items()}

    def read(self, text: str) -> list[Word]:
        """The encoded words of a whole text, in order."""
        words = SPLIT.findall(text)
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        new = list(set(words).difference(self.words))
        for word, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            ids = found.ids
            self.words[word] = Word(ids, " ".join(map(str, ids)), self.decode(ids))
        return list(map(self.words.__getitem__, words))

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text."""
        return [i for word in self.read(text) for i in word.ids]

    def spans(self, text: str) -> list[tuple[int, int]]:
        """First and past-the-last character that each token of a text touches."""
        start, found = 0, []
        words = SPLIT.findall(text)
        for word, encoded in zip(words, self.tokenizer.encode_batch(words, add_special_tokens=False)):
            found += [(start + a, start + b) for a, b in encoded.offsets]
            start += len(word)
        return found

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.pieces.__getitem__, ids))


@lru_cache(maxsize=2)
def _vocabulary(definition: str) -> ByteBpe:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
    return ByteBpe(definition)


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(text: Column, definition: str) -> Column:
    """Token ids of each text with the first and past-the-last character that
    each token touches. Tokens that share a split character share its span.
    NULL stays NULL; an empty text has no tokens."""
    shared = SparkSession.active().sparkContext.broadcast(definition)

    @F.pandas_udf(ENCODED)
    def run(texts: pd.Series) -> pd.DataFrame:
        bpe, rows = _vocabulary(shared.value), []
        for text in texts:
            spans = [] if text is None else bpe.spans(text)
            rows.append((None if text is None else bpe.encode(text), [a for a, _ in spans], [b for _, b in spans]))
        return pd.DataFrame(rows, columns=["ids", "starts", "ends"])

    found = run(text)
    return F.when(text.isNotNull(), found)


def token_ids(text: Column, definition: str) -> Column:
    """Token ids of each whole text; NULL stays NULL."""
    shared = SparkSession.active().sparkContext.broadcast(definition)

    @F.pandas_udf("array<int>")
    def run(texts: pd.Series) -> pd.Series:
        bpe = _vocabulary(shared.value)
        return pd.Series([None if t is None else bpe.encode(t) for t in texts], dtype=object)

    return run(text)


def decode(ids: Column, definition: str) -> Column:
    """The bytes behind an array of token ids; NULL stays NULL."""
    shared = SparkSession.active().sparkContext.broadcast(definition)

    @F.pandas_udf("binary")
    def run(arrays: pd.Series) -> pd.Series:
        bpe = _vocabulary(shared.value)
        return pd.Series([None if a is None else bpe.decode(list(a)) for a in arrays], dtype=object)

    return run(ids)


def token_digests(text: Column, definition: str) -> Column:
    """Per text: token count, SHA-256 of the decimal ids joined by spaces and
    of the decoded bytes. The ids stay inside the task, so nothing wider than
    a row of digests is written. NULL counts as an empty text."""
    shared = SparkSession.active().sparkContext.broadcast(definition)

    @F.pandas_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
    def run(texts: pd.Series) -> pd.DataFrame:
        bpe, rows = _vocabulary(shared.value), []
        for text in texts:
            words = bpe.read(text or "")
            rows.append((sum(len(w.ids) for w in words),
                         hashlib.sha256(" ".join([w.ids_text for w in words]).encode()).hexdigest(),
                         hashlib.sha256(b"".join([w.data for w in words])).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return run(text)


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document with the 50k byte-level vocabulary and decode it
    again: token count and digests of the ids and of the decoded bytes."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    definition = read_definition(os.path.join(folder, "byte_bpe_50k.json"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return docs.select("doc_id", token_digests(F.col("text"), definition).alias("d")).select("doc_id", "d.*")
