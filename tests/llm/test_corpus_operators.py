"""Corpus operators on small invented rows, held against plain-Python versions."""

import base64
import json
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.llm import (byte_bpe, components, decontamination, html_layout, language_id, simhash, sketches,
                        suffix_dedup, tool_calls, url_templates)

SCHEMA = "doc_id long, text string, items string, row string, simhash string, marks string"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def prose(n, seed):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, and extra columns named like ones that the operators make."""
    base = prose(300, 1)
    texts = [(1, None), (2, ""), (3, " \n\t"), (4, "one two"), (5, base), (6, base), (6, base), (None, base + " end"),
             (7, prose(20_000, 2)), (8, base.replace("alpha", "omega", 1)), (9, "É ß 😀 \0 x"), (10, "%%% 123 $$$")]
    return spark.createDataFrame([(i, t, "x", "x", "x", "x") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_match_a_walk(spark):
    pick = random.Random(3)
    edges = [(pick.randrange(200), pick.randrange(200)) for _ in range(130)] + [(i, i + 1) for i in range(300, 340)] + [(5, None)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    around = {}
    for a, b in edges:
        if b is not None and a != b:
            around.setdefault(a, set()).add(b)
            around.setdefault(b, set()).add(a)
    expected, seen = {}, set()
    for start in sorted(around):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in seen:
                seen.add(node)
                expected[node] = start
                todo += around[node]
    assert found == expected


def test_next_row_in_descending_order(spark):
    pick = random.Random(4)
    keys = pick.sample(range(-5000, 5000), 500)
    frame = spark.createDataFrame([(k, f"t{k}") for k in keys], "k long, t string")
    found = {r.k: r.next_t for r in sketches.with_next(frame, "k", ["t"], blocks=16).collect()}
    order = sorted(keys, reverse=True)
    assert found == {k: f"t{order[(i + 1) % len(order)]}" for i, k in enumerate(order)}


def test_sketches_are_equal_for_equal_texts_and_estimate_containment(spark, docs, none):
    found = [(r.text, r.s) for r in sketches.with_sketch(docs, "text", "s").select("text", "s").collect()]
    assert len({str(s) for t, s in found if t == prose(300, 1)}) == 1
    assert all(s == [] for t, s in found if not (t or "").strip())
    whole = prose(6000, 5)
    pair = spark.createDataFrame([(whole, " ".join(whole.split()[:1500])), (whole, prose(400, 6))], "a string, b string")
    pair = sketches.with_likeness(sketches.with_sketch(sketches.with_sketch(pair, "a", "x"), "b", "y"), "x", "y", "near")
    near = [r.near for r in pair.collect()]
    assert near[0] > 0.95 and near[1] < 0.05
    assert sketches.with_sketch(none, "text", "s").count() == 0


def test_url_rules_and_templates(spark):
    urls = ["http://A.example.com/en/1?x", "https://www.example.com/en/2#t", "http://b.example.com/en", "x.com/en/", None,
            "ftp://shop.net/es/3", "http://shop.net", "http://notcom/"]
    rows = {r.url: r for r in url_templates.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string")).collect()}
    assert [(rows[u].host, rows[u].path, rows[u].rule, rows[u].verdict) for u in urls] == [
        ("a.example.com", "/en/1", "example.com/en/", "block"), ("www.example.com", "/en/2", "www.example.com/en/", "allow"),
        ("b.example.com", "/en", "com/", "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("shop.net", "/es/3", "net/es/", "block"), ("shop.net", "", None, "allow"), ("notcom", "/", None, "allow")]
    labelled = [("h", f"/bad/{i}", 1) for i in range(20)] + [("h", f"/good/{i}", 0) for i in range(20)] + [
        ("h", "/bad/new", None), ("h", "/good/new", None)]
    found = {r.path: r for r in url_templates.with_templates(spark.createDataFrame(labelled, "host string, path string, label int")).collect()}
    assert found["/bad/new"].template == "/bad/*" and found["/bad/new"].purity > 0.9 > 0.1 > found["/good/new"].purity


def test_tokens_match_the_rank_file(spark, docs):
    tiktoken = pytest.importorskip("tiktoken")
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    exact = tiktoken.Encoding("exact", pat_str=byte_bpe.SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
    definition = byte_bpe.read_definition(os.path.join(folder, "byte_bpe_50k.json"))
    rows = docs.withColumn("e", byte_bpe.encode(F.col("text"), definition)).withColumn("back", byte_bpe.decode(F.col("e.ids"), definition))
    for row in rows.collect():
        if row.text is None:
            assert row.e is None and row.back is None
        else:
            assert row.e.ids == exact.encode_ordinary(row.text) and bytes(row.back) == row.text.encode()
            assert len(row.e.starts) == len(row.e.ids) and (not row.text or row.e.ends[-1] == len(row.text))


def removed_by_brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    starts = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if starts[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        yield bytes(c for c, g in zip(d, gone) if not g), sum(g and (not i or not gone[i - 1]) for i, g in enumerate(gone))


def test_repeated_strings_match_brute_force(spark, none):
    pick = random.Random(8)
    noise = lambda n: "".join(pick.choice("ab é\n") for _ in range(n))
    shared = [noise(n) for n in (199, 200, 201, 260, 900)]
    texts = [None, "", "a" * 700, "ab" * 300] + [
        noise(pick.randrange(200)) + "".join(pick.choice(shared)[pick.randrange(50):] + noise(pick.randrange(30)) for _ in range(pick.randrange(4)))
        for _ in range(80)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: (bytes(r.kept), r.n_spans) for r in suffix_dedup.without_repeats(frame).collect()}
    assert found == dict(enumerate(removed_by_brute_force(texts, 200)))
    assert suffix_dedup.without_repeats(none).count() == 0


def test_visible_text():
    page = ("<title>no</title><h1>Head</h1><p>One <b>two</b><p>a &amp; b<br>c<ul><li>x<li>y<ol><li>z</ol></ul><div hidden>no</div>"
            "<table><tr><th>Name<th>Qty<tr><td>pear<td>3</table><script>if (a < b) no()</script>end")
    assert html_layout.visible_text(page) == (
        "Head\n\nOne two\n\na & b\nc\n\n- x\n- y\n  1. z\n\nName  Qty\npear  3\n\nend")
    assert [html_layout.visible_text(h) for h in (None, "", "<", "</p>", "<li>x", "<a b='x")] == [None, "", "<", "", "- x", "<a b='x"]
    assert html_layout.visible_text("<div>" * 5000 + "x") == "x"


def test_only_hiding_attributes_hide():
    shown = ['title="A hidden gem"', 'class="nav hidden md:block"', 'style="backface-visibility:hidden"', "data-type=hidden",
             'alt="display:none"', 'style="display:none;display:block"']
    gone = ["hidden", 'HIDDEN=""', 'class=a hidden', 'style="color:red; DISPLAY : none !important"', "style=visibility:hidden"]
    assert [html_layout.visible_text(f"<div {a}>x</div>") for a in shown + gone] == ["x"] * len(shown) + [""] * len(gone)


def test_attribute_values_of_any_length_stay_out():
    markup = "<p>no</p><script>" * 500
    assert html_layout.visible_text(f"<div data-a=\"{markup}\">x</div><p srcdoc='{markup}' hidden>y</p>z") == "x\nz"
    assert html_layout.visible_text("<a title=\"5\" tall\" href='>'>x</a> <b a=\"y>z") == "x z"
    assert html_layout.visible_text("if a <b <p>c") == "if a <b\n\nc"
    for broken in ('<a b="<a" ', "<a b='", '<a b="', "<a ", "<a b=\"'>"):
        assert html_layout.visible_text(broken * 50_000) is not None


def test_benchmark_passages_are_found_and_clean_texts_are_not(spark, docs):
    items = [(i, prose(40, 100 + i)) for i in range(30)] + [(99, None), (98, "")]
    pick = random.Random(9)

    def edited(text):
        return " ".join("changed" if pick.random() < 0.06 else w.upper() for w in text.split())

    rows = [(i, f"{prose(150, 200 + i)}, {edited(t)}. {prose(90, 300 + i)}") for i, t in items[:30]] + [(1000 + i, prose(300, 400 + i)) for i in range(30)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.with_benchmark_items(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    hits = {r.doc_id: [i.item_id for i in r["items"]] for r in found}
    assert sum(hits[i] == [i] for i in range(30)) >= 27
    assert not any(hits[i] for i in hits if i >= 1000)
    assert decontamination.with_benchmark_items(docs, benchmark.limit(0), out="found").filter("size(found) > 0").count() == 0


def items_in(spark, passages, items):
    rows = spark.createDataFrame([(i, f"{prose(50, 1)} {p} {prose(50, 2)}") for i, p in enumerate(passages)], "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {r.doc_id: [i.item_id for i in r["items"]] for r in decontamination.with_benchmark_items(rows, benchmark).collect()}
    return [found[i] for i in range(len(passages))]


def test_benchmark_passages_are_found_wherever_they_were_edited(spark):
    items = [prose(n, 500 + n) for n in range(15, 55)]
    for at in (0, 0.4, 0.85):
        passages = []
        for words in map(str.split, items):
            first = int(at * len(words))
            passages.append(" ".join(words[:first] + ["other"] * (len(words) // 7) + words[first + len(words) // 7:]))
        assert items_in(spark, passages, items) == [[i] for i in range(len(items))]


def test_benchmark_passages_are_found_with_changed_letters_and_without_spaces(spark):
    # Deliberately garbled text, made up for this test.
    items = [prose(n, 600 + n) for n in range(15, 55)]
    garbled = [" ".join(w[:2] + "y" + w[3:] for w in t.split()) for t in items]
    assert items_in(spark, garbled, items) == [[i] for i in range(len(items))]
    pick = random.Random(11)
    signs = lambda n: "".join(chr(0x4E00 + pick.randrange(3000)) for _ in range(n))
    unspaced = [signs(40) for _ in range(20)]
    assert items_in(spark, [signs(70) + t[:20] + signs(4) + t[24:] + signs(70) for t in unspaced], unspaced) == [[i] for i in range(20)]


def test_many_passages_are_compared_at_once_as_exactly_as_one_by_one():
    """Invented strings of few letters, so that chance gives them much in common."""
    def by_table(item, text):
        row = [0] * (len(text) + 1)
        for i, x in enumerate(item, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(text, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return min(row)

    pick = random.Random(12)
    items = ["".join(pick.choices("abcé漢", k=n)) for n in (1, 2, 63, 64, 65, 128, 150)]
    pairs = [(item, "".join(pick.choices("abcdé漢", k=n))) for item in items for n in (0, 1, 40, 64, 130, 200)]
    pairs += [(item, "dd" + item[:30] + "d" + item[31:] + "dd") for item in items]
    patterns = {item: decontamination.pattern(item) for item in items}
    found = decontamination.fewest_edits([(patterns[item], text) for item, text in pairs])
    assert found == [by_table(item, text) for item, text in pairs]


def test_languages_are_told_apart(spark, docs):
    # Invented sentences, enough to learn two profiles from.
    known = [(i, "the cat and the dog sat on the mat with their hats", "en") for i in range(5)] + [
        (i, "der hund und die katze sitzen auf der matte mit ihren hüten", "de") for i in range(5, 10)] + [(11, None, "en"), (12, "x", None)]
    profiles = language_id.learn_profiles(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    assert sorted(profiles) == ["de", "en"]
    says = lambda text: language_id.closest(text, profiles, language_id.PROFILE_SIZE)[0]
    assert [says("that hat on the cat"), says("die hunde und der hut"), says("123 !"), says(None)] == ["en", "de", "und", "und"]
    assert docs.select(language_id.predict_language(F.col("text"), profiles).alias("p")).filter("p.score NOT BETWEEN 0 AND 1").count() == 0


def test_simhash_groups_match_all_pairs(spark, docs, none):
    pick = random.Random(10)
    prints = [pick.getrandbits(63) for _ in range(60)]
    prints += [p ^ 1 << pick.randrange(63) ^ 1 << pick.randrange(63) for p in prints[:40]]
    found = simhash.near_fingerprints(spark.createDataFrame([(p,) for p in prints], "f long"), "f")
    groups = {r.node: r.component for r in components.connected_components(found).collect()}
    assert all(groups.get(a, a) == groups.get(b, b) for a in prints for b in prints if (a ^ b).bit_count() <= 2)
    assert all((r.a ^ r.b).bit_count() <= 2 for r in found.collect())
    rows = [(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()]
    assert len(rows) == docs.count() and {(5, 5), (6, 5), (2, 1), (3, 1)} <= set(rows)
    assert simhash.near_duplicates(none).count() == 0


def test_tool_calls_are_linked_checked_and_ordered(spark):
    # An invented conversation whose rows are out of order.
    schemas = {"add": {"type": "object", "required": ["a"], "properties": {"a": {"type": ["integer", "object"]}}, "additionalProperties": False}}
    rows = [(1, 0, "user", "hi", None, None, None), (1, 1, "tool", "3", "c1", "add", None), (1, 2, "assistant", None, "c1", "add", '{"a": 1}'),
            (1, 3, "assistant", "", "c2", "add", '{"a": {"$result": "c1"}}'), (1, 4, "tool", "4", "c2", "add", None),
            (1, 5, "assistant", "", "c3", "add", '{"b": 1}'), (1, 6, "tool", "", "c9", "add", None), (None, 7, None, None, "c1", None, "{")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, call_id string, tool string, arguments string")
    found = tool_calls.format_conversations(frame, schemas).orderBy("conv_id", "place", "depth", "turn").collect()
    assert [(r.kind, r.call_id, r.error) for r in found if r.conv_id] == [
        ("message", None, None), ("call", "c1", None), ("result", "c1", None), ("call", "c2", None), ("result", "c2", None),
        ("call", "c3", "call without result"), ("result", "c9", "result without call")]
    assert json.loads(found[2].json)["call"] == {"arguments": '{"a":1}', "id": "c1", "name": "add"}
    assert len(found) == len(rows)


def test_broken_characters_and_numbers_in_arguments(spark):
    # Made-up arguments: half of an emoji, as in cut text, and numbers that JSON lacks.
    texts = ['{"q": "cut \\ud83d"}', '{"\\ud83d": 1}', '{"q": {"$result": "\\ud83d"}}', '{"q": NaN}', '{"q": 1e999}', '{"q": "\\ud83d\\ude00"}']
    rows = [(1, i, "assistant", "", f"c{i}", "find", text) for i, text in enumerate(texts)] + [(1, i, "tool", "", f"c{i}", "find", None) for i in range(6)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, call_id string, tool string, arguments string")
    schemas = {"find": {"type": "object", "properties": {"q": {}}, "additionalProperties": False}}
    found = {r.call_id: r for r in tool_calls.format_conversations(frame, schemas).filter("kind = 'call'").collect()}
    arguments = [json.loads(found[f"c{i}"].json)["call"].get("arguments") for i in range(6)]
    assert arguments[0] == '{"q":"cut \\ud83d"}' and json.loads(arguments[0]) == json.loads(texts[0]) and arguments[5] == '{"q":"😀"}'
    assert [found[f"c{i}"].error for i in range(6)] == [
        None, "$.\\ud83d: unknown", "unresolved reference", "arguments are not JSON", "arguments are not JSON", None]
