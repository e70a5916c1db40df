"""URLs judged by rules and, where no rule fits, by what rules say about URLs of the same form.

The paths of a host form a tree of templates.  Level by level, segments that many of a
branch's URLs share are kept and all others become a wildcard.  Branches beside each other
merge if the shares of blocked URLs in them don't differ significantly.  A template is
rejected if the blocked share of its URLs that rules judge, smoothed by that of the same
template on all hosts and of all URLs, is high.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from followrank.llm.spread import with_group_facts
from followrank.llm.stored import stored

#: A segment is kept if at least so many URLs of its branch, and such a share of them, have it.
LEAST_URLS, LEAST_SHARE = 20, 0.05
#: Segments of a template; those behind count as one more wildcard.
DEPTH = 4
#: Standard errors by which the shares of two branches differ if they stay apart.
APART = 2.0
#: URLs that the more general share counts for, and the share from which a template is rejected.
PRIOR_URLS, REJECTED_FROM = 10, 0.5
#: Parts into which the URLs of one branch are dealt where they meet its segments.
PARTS = 32


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL, both empty if it is null or has no ``://``."""
    behind = F.coalesce(F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)), F.lit(""))
    host = F.regexp_extract(behind, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(behind, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fitting_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest of ``rules`` (``host/path``) that fits: same host or one above it, same beginning of the path."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        top, slash, begin = rule.partition("/")
        fits.append(F.when(((host == top) | host.endswith(f".{top}")) & path.startswith(slash + begin), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def meet(urls: DataFrame, branches: DataFrame, keys: list[str]) -> DataFrame:
    """``urls`` left-joined with ``branches``; the URLs of a branch are dealt into parts, each with its copy of the branch."""
    dealt = urls.withColumn("_part", F.pmod(F.xxhash64("segments", "seed"), F.lit(PARTS)).cast("int"))
    copies = branches.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return dealt.join(copies, [*keys, "_part"], "left").drop("_part")


def kept_segments(urls: DataFrame) -> DataFrame:
    """``host, template, segment, branch``: segments common enough to be kept, and the names of their merged branches."""
    labelled, blocked = F.count("blocked"), F.coalesce(F.sum("blocked"), F.lit(0))
    counts = urls.where("segment is not null").groupBy("host", "template", "segment").agg(
        F.count(F.lit(1)).alias("n"), labelled.alias("labelled"), blocked.alias("blocked")
    )
    inside = with_group_facts(counts, ["host", "template"], "segment", {"part": F.sum("n")}, {"all": F.sum("part")})
    common = inside.where((F.col("n") >= LEAST_URLS) & (F.col("n") >= LEAST_SHARE * F.col("all")))  # a bounded number per branch
    share = F.try_divide("blocked", "labelled")
    beside = Window.partitionBy("host", "template", F.col("labelled") > 0).orderBy(share, "segment")
    last = {c: F.lag(c).over(beside) for c in ("labelled", "blocked")}
    pooled = (F.col("blocked") + last["blocked"] + 1) / (F.col("labelled") + last["labelled"] + 2)
    error = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1), "labelled") + F.try_divide(F.lit(1), last["labelled"])))
    # Without labels nothing shows that two branches are alike, hence they stay apart.
    new = F.coalesce(share - F.try_divide(last["blocked"], last["labelled"]) > APART * error, F.lit(True))
    numbered = common.withColumn("new", new.cast("int")).withColumn("group", F.sum("new").over(beside))
    merged = Window.partitionBy("host", "template", F.col("labelled") > 0, "group")
    return numbered.select("host", "template", "segment", F.array_join(F.sort_array(F.collect_set("segment").over(merged)), "|").alias("branch"))


def url_templates(urls: DataFrame) -> DataFrame:
    """``urls`` (``host, path, blocked``, other columns) with ``template``, the merged form of the path, and ``form``, the unmerged one.

    ``blocked`` is 1 or 0 where a rule judges the URL, else null.
    """
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    urls = urls.withColumn("segments", segments).withColumn("seed", F.monotonically_increasing_id())
    urls = stored(urls.withColumn("template", F.lit("")).withColumn("form", F.lit("")), "urls")
    for level in range(DEPTH):
        urls = urls.withColumn("segment", F.get("segments", F.lit(level)))
        met = meet(urls, kept_segments(urls), ["host", "template", "segment"])
        there = F.col("segment").isNotNull()
        longer = lambda name, kept: F.when(there, F.concat(name, F.lit("/"), F.coalesce(kept, F.lit("*")))).otherwise(F.col(name))
        known = F.when(F.col("branch").isNotNull(), F.col("segment"))
        urls = stored(met.withColumns({"template": longer("template", F.col("branch")), "form": longer("form", known)}).drop("branch", "segment"), "urls")
    deeper = F.when(F.size("segments") > DEPTH, F.lit("/**")).otherwise("")
    return urls.withColumns({"template": F.concat("template", deeper), "form": F.concat("form", deeper)}).drop("segments")


def judge_urls(pages: DataFrame, rules: Mapping[str, str], url: str = "url") -> DataFrame:
    """The rows of ``pages`` with ``host, path, rule, template, rejected_share, verdict``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``; the longest that fits decides.  For
    other URLs ``verdict`` is ``block`` if ``rejected_share``, the smoothed blocked share of
    their template, is at least ``REJECTED_FROM``.  Without any URL that a rule judges, all
    are allowed.  URLs that are null or have no ``://`` have an empty host and path, and are
    judged like others.  Columns of ``pages`` with the names of results are replaced.
    """
    host, path = url_parts(F.col(url))
    verdicts = F.create_map(*(F.lit(x) for pair in (rules or {"": ""}).items() for x in pair))
    own = pages.select(F.struct("*").alias("page"), host.alias("host"), path.alias("path"))
    ruled = own.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn("ruled", verdicts[F.col("rule")])
    found = url_templates(ruled.withColumn("blocked", (F.col("ruled") == "block").cast("int")))
    known, total = found.agg(F.count("blocked"), F.coalesce(F.sum("blocked"), F.lit(0))).first()
    share = F.lit(total / known if known else 0.0)
    for keys in (["form"], ["host", "template"]):
        found = with_group_facts(
            found, keys, "seed", {"k": F.count("blocked"), "b": F.coalesce(F.sum("blocked"), F.lit(0))}, {"known": F.sum("k"), "bad": F.sum("b")}
        )
        share = (F.col("bad") + PRIOR_URLS * share) / (F.col("known") + PRIOR_URLS)
        found = found.withColumn("share", share).drop("known", "bad")
        share = F.col("share")
    names = ("host", "path", "rule", "template", "rejected_share", "verdict")
    verdict = F.coalesce("ruled", F.when(share >= REJECTED_FROM, "block").otherwise("allow"))
    return found.withColumn("rejected_share", share).withColumn("verdict", verdict).select(
        *(F.col("page")[c].alias(c) for c in pages.columns if c not in names), *names
    )
