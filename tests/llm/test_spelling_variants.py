"""Spelling variants held against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from quarry.llm import spelling_variants


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def expected(words, least=7):
    counts = {w: n for w, n in Counter(words).items() if w is not None and len(w) >= least and n > 1}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 10 * counts[w] else None for w, b in best.items()}
    rows = []
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return rows


def misspelt(word, pick):
    at = pick.randrange(len(word) + 1)
    return pick.choice([word[:at] + word[at + 1:], word[:at] + pick.choice("abñ😀") + word[at:], word[:at] + "c" + word[at + 1:]])


@pytest.mark.parametrize("frequent", [1 << 17, 40])
def test_matches_all_pairs(spark, monkeypatch, frequent):
    monkeypatch.setattr(spelling_variants, "FREQUENT", frequent)
    pick = random.Random(8)
    parts = ["an", "tion", "der", "é", "qu", "aaa", "st"]
    words = []
    for _ in range(150):
        word = "".join(pick.choices(parts, k=pick.randrange(3, 6)))
        once = misspelt(word, pick)
        words += [word] * pick.choice([2, 30, 400]) + [once] * pick.choice([1, 2, 30]) + [misspelt(once, pick)] * 2
    words += [None, None, "", "short", "short"] + ["aaaaaaa", "aaaaaaaa", "aaaaaaaaa" * 300, "aaaaaaaaa" * 300 + "b"] * 2
    rows = spark.createDataFrame([(w, 1, "x") for w in words], "word string, n int, form string")
    got = spelling_variants.group_variants(rows)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected(words)))


def test_no_words(spark):
    assert spelling_variants.group_variants(spark.createDataFrame([], "word string")).count() == 0


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Don't ÉCOLE x2y"), (2, None), (None, ""), (None, "Z")], "doc_id long, text string")
    assert sorted((r.run, r.doc_id) for r in spelling_variants.letter_runs(docs).collect()) == [
        ("don", 1), ("t", 1), ("x", 1), ("y", 1), ("z", None), ("École", 1)]
