"""URL filters: a tree of path templates per host, judged by labelled examples.

URLs that a rule decides serve as labelled examples for the rest. Level by
level, segments that rarely recur below their parent become a wildcard, and
labelled branches whose blocked share does not differ from their siblings' are
merged. A template is rejected when its smoothed share of blocked examples is
high; a template without examples is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import stored
from quarry.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
# (host, path, verdict): a rule fits its host and all subdomains.
RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]

DEPTH = 4  # levels of the tree; what lies deeper shares its ancestor's template
SHARE = 0.02  # a segment is kept if so large a part of its siblings' URLs have it ...
SUPPORT = 2  # ... and at least so many
Z = 1.96  # branches differ when the two-proportion test passes this
PURITY = 0.8  # smoothed share of blocked examples from which a template is rejected


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + F.lit(3), F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return (F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits (as ``host/path``) and its verdict, or NULLs."""
    rule = verdict = F.lit(None).cast("string")
    for rule_host, rule_path, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        rule, verdict = F.when(fits, rule_host + rule_path).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def _branches(rows: DataFrame) -> DataFrame:
    """For each (host, template, segment): the name its branch goes by."""
    sums = [F.sum(c).alias(c) for c in ("n", "labelled", "blocked")]
    children = rows.groupBy("host", "template", "segment").agg(
        F.count(F.lit(1)).alias("n"), F.count("label").alias("labelled"), F.coalesce(F.sum("label"), F.lit(0)).alias("blocked"))
    parents = children.groupBy("host", "template").agg(*sums).select(
        F.col("host").alias("p_host"), F.col("template").alias("p_template"), F.col("n").alias("all_n"),
        F.col("labelled").alias("all_labelled"), F.col("blocked").alias("all_blocked"))
    both = children.join(parents, (F.col("host") == F.col("p_host")) & (F.col("template") == F.col("p_template")))
    recurs = (F.col("n") >= SUPPORT) & (F.col("n") >= SHARE * F.col("all_n"))
    pooled = F.col("all_blocked") / F.col("all_labelled")
    gap = F.abs(F.col("blocked") / F.col("labelled") - pooled)
    similar = (F.col("labelled") > 0) & (gap <= Z * F.sqrt(pooled * (1 - pooled) / F.col("labelled")))
    kept = both.withColumn("branch", F.when(F.col("segment").isNull(), "").when(~recurs, "*").when(similar, "~")
                           .otherwise(F.col("segment")))
    # At most 1 / SHARE siblings recur, so a merged branch has a short name.
    merged = kept.filter("branch = '~'").groupBy("host", "template").agg(
        F.array_join(F.sort_array(F.collect_set("segment")), "|").alias("names")).select(
        F.col("host").alias("m_host"), F.col("template").alias("m_template"), "names")
    named = kept.join(merged, (F.col("host") == F.col("m_host")) & (F.col("template") == F.col("m_template")), "left")
    return named.select("host", "template", "segment", F.when(F.col("branch") == "~", F.col("names"))
                        .otherwise(F.col("branch")).alias("branch"))


def with_templates(urls: DataFrame, host: str = "host", path: str = "path", label: str = "label",
                   depth: int = DEPTH) -> DataFrame:
    """Add ``template`` and ``purity`` to every row of ``urls``; ``label`` is 1
    for a blocked example, 0 for an allowed one, NULL for neither. Paths with
    no segment have the template ``/``; NULL hosts and paths count as empty."""
    own = F.struct(*[F.col(f"`{c}`") for c in urls.columns]).alias("row")
    rows = urls.select(own, F.coalesce(host, F.lit("")).alias("host"), F.col(label).cast("int").alias("label"),
                       F.filter(F.split(F.coalesce(path, F.lit("")), "/"), lambda s: s != "").alias("segments"),
                       F.lit("").alias("template"))
    for level in range(depth):
        rows = stored(rows.withColumn("segment", F.get("segments", F.lit(level))), f"urls-{level}")
        names = _branches(rows.filter("segment IS NOT NULL"))
        rows = (rows.join(names, ["host", "template", "segment"], "left")
                .withColumn("template", F.when(F.col("branch").isNotNull(), F.concat("template", F.lit("/"), "branch"))
                            .otherwise(F.col("template"))).drop("segment", "branch"))
    rows = stored(rows.withColumn("template", F.when(F.col("template") == "", "/").otherwise(F.col("template"))), "urls")
    judged = rows.groupBy("host", "template").agg(
        ((F.coalesce(F.sum("label"), F.lit(0)) + 1) / (F.count("label") + 2)).alias("purity"))
    return rows.join(judged, ["host", "template"]).select("row.*", "template", "purity")


def judge_urls(pages: DataFrame, url: str = "url", rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``template``, ``purity`` and ``verdict``
    to every row. A rule's verdict stands; other URLs take their template's."""
    host, path = host_and_path(F.col(url))
    parts = pages.withColumns({"host": F.coalesce(host, F.lit("")), "path": F.coalesce(path, F.lit(""))})
    rule, says = longest_rule(F.col("host"), F.col("path"), rules)
    parts = parts.withColumns({"rule": rule, "says": says})
    parts = parts.withColumn("label", F.when(F.col("says").isNotNull(), (F.col("says") == BLOCK).cast("int")))
    by_template = F.when(F.col("purity") >= PURITY, BLOCK).otherwise(ALLOW)
    return with_templates(parts).withColumn("verdict", F.coalesce("says", by_template)).drop("says", "label")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL, by the rules or by its path template."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "template", "purity")
