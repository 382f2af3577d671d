"""Judging URLs by rules and, where no rule fits, by what is known of similar paths.

The paths of a host form a tree of segments. Identifiers, and branches whose labelled
URLs are alike, become wildcards, so each URL belongs to one template such as
``/?/archive/*``. A template whose labelled URLs are almost all bad is rejected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.line_dedup import small_letters
from tablekit.llm.shared import settled
from tablekit.sources.tables import read_input

#: Action, host and start of the path. A rule fits its host and all subdomains.
Rule = tuple[str, str, str]
RULES: tuple[Rule, ...] = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Identifiers inside a segment: UUIDs, long hexadecimal numbers and runs of digits.
_IDENTIFIER = r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|\b(?=[a-fA-F]*[0-9])[0-9a-fA-F]{8,}\b|[0-9]+"


def with_host_and_path(urls: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path`` of ``url``; both are empty for a null
    ``url`` and one without ``://``."""
    return (urls.withColumn("host", small_letters(F.coalesce(F.regexp_extract("url", _PARTS, 1), F.lit(""))))
            .withColumn("path", F.coalesce(F.regexp_extract("url", _PARTS, 2), F.lit(""))))


def fitting_rule(rules: Sequence[Rule] = RULES) -> Column:
    """``rule`` (host and path) and ``action`` of the longest rule that fits ``host`` and
    ``path``; null if none does."""
    result = F.lit(None).cast("struct<rule string, action string>")
    for action, host, path in sorted(rules, key=lambda rule: len(rule[1] + rule[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        result = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(action).alias("action"))).otherwise(result)
    return result


def junk(html: Column) -> Column:
    """1 for a page with more signs such as ``#`` and ``$`` than a tenth of its words, else
    0; null for one without words, which tells nothing."""
    text = F.regexp_replace(html, r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    words = F.regexp_count(text, F.lit(r"\S+"))
    return F.when(words > 0, (10 * F.regexp_count(text, F.lit("[#*$%|]|&amp;")) > words).cast("int"))


def templates(urls: DataFrame, depth: int = 6, least_labels: int = 5, z: float = 2.58) -> DataFrame:
    """The template of each kind of path, from ``host, path, bad`` (1, 0 or null: unknown).

    Returns ``host, segments, template, labelled, bad``, where ``segments`` is what
    ``path_segments`` makes of a path. Level by level, a segment becomes ``?``, which no
    path contains, if the share of bad URLs below it does not differ from that of its
    siblings, which need ``least_labels`` labelled URLs, by a two-sided test at ``z``. Few
    labels can hardly differ, so rare branches merge unless their siblings are all of
    another kind. Branches nobody has labelled stay, so labels of their siblings never
    reject them.

    Only counts per kind of path are worked on, never single URLs.
    """
    kinds = settled(urls.groupBy("host", path_segments(F.col("path"), depth).alias("segments"))
                    .agg(F.count("bad").alias("labelled"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
                    .withColumn("template", F.col("segments")))
    for level in range(1, depth + 1):
        at_level = kinds.where(F.size("template") >= level)
        parent = F.slice("template", 1, level - 1)
        branches = at_level.groupBy("host", parent.alias("parent"), F.element_at("template", level).alias("segment")) \
            .agg(F.sum("labelled").alias("n"), F.sum("bad").alias("k"))
        siblings = branches.groupBy("host", "parent").agg(F.sum("n").alias("all_n"), F.sum("k").alias("all_k"))
        others_n, others_k = F.col("all_n") - F.col("n"), F.col("all_k") - F.col("k")
        pooled = F.col("all_k") / F.col("all_n")
        error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("n") + 1 / others_n))
        told = (F.col("n") > 0) & (others_n >= least_labels)
        alike = F.when(told, F.abs(F.col("k") / F.col("n") - others_k / others_n) <= z * error).otherwise(False)
        merged = (branches.join(siblings, ["host", "parent"]).where(alike)
                  .select("host", "parent", "segment", F.lit(True).alias("merge")))
        known = kinds.withColumn("parent", parent).withColumn("segment", F.try_element_at("template", F.lit(level)))
        general = F.concat("parent", F.array(F.lit("?")), F.slice("template", F.lit(level + 1), F.size("template")))
        kinds = settled(known.join(merged, ["host", "parent", "segment"], "left")
                        .withColumn("template", F.when(F.col("merge"), general).otherwise(F.col("template")))
                        .select("host", "segments", "template", "labelled", "bad"))
    return kinds


def path_segments(path: Column, depth: int = 6) -> Column:
    """The segments of a path with ``*`` for identifiers. The last of ``depth`` holds all that
    is left of the path."""
    return F.split(F.regexp_replace(F.regexp_replace(path, "^/", ""), _IDENTIFIER, "*"), "/", depth)


def rejected_kinds(kinds: DataFrame, purity: float = 0.8, prior: float = 0.1, strength: float = 5.0) -> DataFrame:
    """``host, segments`` of all paths whose template is rejected: its share of bad URLs
    among the labelled, with ``strength`` more at the share ``prior``, reaches ``purity``."""
    share = (F.sum("bad") + prior * strength) / (F.sum("labelled") + strength)
    rejected = kinds.groupBy("host", "template").agg(share.alias("share")).where(F.col("share") >= purity)
    return kinds.join(rejected, ["host", "template"], "left_semi").select("host", "segments")


def judge(urls: DataFrame, rules: Sequence[Rule] = RULES, bad: Column | None = None) -> DataFrame:
    """All columns of ``urls`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or
    block); columns of these names give way.

    The longest fitting rule decides, and templates decide the rest. These are judged by
    what ``bad`` (1, 0 or null) says of their URLs, or else by the rules' own verdicts.
    """
    kept = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    split = with_host_and_path(urls.select(*[F.col(f"`{c}`") for c in kept])).withColumn("_rule", fitting_rule(rules))
    by_rule = F.when(F.col("_rule").isNotNull(), (F.col("_rule.action") == "block").cast("int"))
    action = F.col("_rule.action")
    rejected = settled(rejected_kinds(templates(split.select(
        "host", "path", (by_rule if bad is None else F.coalesce(bad, by_rule)).alias("bad")))))
    found = (split.withColumn("_segments", path_segments(F.col("path"))).alias("u")
             .join(rejected.withColumn("reject", F.lit("block")).alias("r"),
                   (F.col("u.host") == F.col("r.host")) & (F.col("_segments") == F.col("r.segments")), "left"))
    return found.select(*[F.col(f"u.`{c}`") for c in kept], "u.host", "u.path", "_rule.rule",
                        F.coalesce(action, "reject", F.lit("allow")).alias("verdict"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL, where templates are judged by the
    share of their pages that are junk."""
    pages = read_input(spark, root, "pages", ["page_id", "url", "html"])
    return judge(pages, bad=junk(F.col("html"))).select("page_id", "host", "path", "rule", "verdict")
