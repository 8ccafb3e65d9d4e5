"""Tokenizer alignment held against both tokenizers' own output on whole texts."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from quarry.llm import byte_bpe, token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def spans(tokens):
    start, found = 0, []
    for i, data in tokens:
        found.append((i, start, start + len(data)))
        start += len(data)
    return found


def expected(rows):
    """Every pair of tokens compared, text by text."""
    first = Tokenizer.from_file(BYTES)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    to_byte = byte_bpe.byte_characters()
    found, counts = [], Counter()
    for doc_id, text in rows:
        whole = f" {text}".encode()
        a = [(i, bytes(to_byte[c] for c in first.id_to_token(i))) for i in first.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
             for i in second.encode(text)] if text else []
        if {b"".join(d for _, d in a), b"".join(d for _, d in b)} != {whole}:
            a = b = []
        a, b = spans(a), spans(b)
        links = [(i, j) for i, start, end in a for j, low, high in b if low < end and start < high]
        counts.update(links)
        cuts, groups, low = sorted({end for *_, end in a} & {end for *_, end in b}), [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for i, _, end in side if low < end <= cut) for side in (a, b)))
            low = cut
        found.append((doc_id, len(a), len(b), len(cuts), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    best = Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return [(doc_id, a, b, cuts, len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), digest)
            for doc_id, a, b, cuts, links, digest in found]


@pytest.mark.parametrize("common", [1 << 20, 8])
def test_matches_a_plain_version(spark, monkeypatch, common):
    monkeypatch.setattr(token_alignment, "COMMON_PAIRS", common)  # with 8, most counts come through the join
    pick = random.Random(5)
    words = ["the", "Haus", "été", "don't", "12345", "<|endoftext|>", "<s>", "😀", "\0", "\t", "\n\n", "  ", "zzzzqx", "日本語", "á"]
    texts = [None, "", " ", "x", "  x ", "a▁b", "<0x41>", "　y"] + [" ".join(pick.choices(words, k=pick.randrange(1, 60))) for _ in range(40)]
    texts += [texts[9], " ".join(pick.choices(words, k=900)), "word" * 300]
    rows = [(i if i % 7 else None, text) for i, text in enumerate(texts)] + [(9, texts[9])]
    docs = spark.createDataFrame([(*row, "x", "x") for row in rows], "doc_id long, text string, row string, pairs string")
    with open(PIECES, "rb") as file:
        got = token_alignment.align_tokenizers(docs, byte_bpe.read_definition(BYTES), file.read())
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected(rows)))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    with open(PIECES, "rb") as file:
        assert token_alignment.align_tokenizers(docs, byte_bpe.read_definition(BYTES), file.read()).count() == 0


@pytest.mark.parametrize("stretch", [1, 7, 10_000])
def test_stretches_do_not_change_the_merge(stretch):
    pick = np.random.default_rng(2)
    a, b = (np.append(np.flatnonzero(pick.random(3000) < share) + 1, 3001) for share in (0.3, 0.4))
    found = sorted(zip(*(part.tolist() for part in token_alignment.merge_ends(a, b, stretch))))
    starts_a, starts_b = np.append(0, a[:-1]), np.append(0, b[:-1])
    assert found == [(i, j, a[i] == b[j]) for i in range(len(a)) for j in range(len(b)) if starts_a[i] < b[j] and starts_b[j] < a[i]]
