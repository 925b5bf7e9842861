"""Allow or block web addresses: given rules first, then templates of paths learned per host.

Below each host the path segments form a tree. Level by level, a segment keeps a
branch of its own only if the labels below it speak, beyond chance, for another
verdict than those of its siblings; all other segments are variable or alike and merge into one wildcard. What results are a few
templates per host, such as ``/de/*``. A template is blocked when its share of
good labels is low, smoothed towards that of the same template on all hosts and
that of all pages. Pages that a rule decides serve as labels, besides those given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.stored import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule (``host/path``) whose host is this one or a parent domain and whose path begins this path; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, start = rule.partition("/")
        fits = (host == domain) | F.endswith(host, F.lit(f".{domain}"))
        found = F.when(fits & F.startswith(path, F.lit(slash + start)), F.lit(rule)).otherwise(found)
    return found


def _labels() -> list[Column]:
    return [F.count("good").alias("labelled"), F.coalesce(F.sum("good"), F.lit(0)).alias("liked")]


def _next(segment: Column, own: Column) -> Column:
    """What a path's next segment adds to its template."""
    return F.when(segment.isNull(), "").when(own, F.concat(F.lit("/"), segment)).otherwise("/*")


def _grow(known: DataFrame, level: int, z: float, weight: float, threshold: float) -> DataFrame:
    """The labelled paths that go on at ``level`` below a node whose labels could still part, with their next template.

    ``own`` tells whether the path's segment has a branch of its own there.
    """
    here = known.filter(F.size("segments") > level).withColumn("segment", F.col("segments")[level])
    node = ["host", "template"]
    branches = here.groupBy(*node, "segment").agg(F.sum("labelled").alias("n"), F.sum("liked").alias("k"))
    nodes = branches.groupBy(*node).agg(F.sum("n").alias("all_n"), F.sum("k").alias("all_k"), F.count(F.lit(1)).alias("siblings"))
    # With fewer labels not even a perfect split would be beyond chance.
    nodes = nodes.filter((F.col("all_k") > 0) & (F.col("all_k") < F.col("all_n")) & (F.col("all_n") > z * z))
    mean, others = F.col("all_k") / F.col("all_n"), F.col("all_n") - F.col("n")
    else_good = F.try_divide(F.col("all_k") - F.col("k"), others)
    here_good = (F.col("k") + weight * mean) / (F.col("n") + weight)
    chance = mean * (1 - mean) * (1 / F.col("n") + F.try_divide(F.lit(1), others))
    # The more siblings there are, the further the oddest of them strays by chance alone.
    beyond = F.pow(F.col("k") / F.col("n") - else_good, 2) > (z * z + 2 * F.log("siblings")) * chance
    own = F.coalesce(beyond & ((here_good < threshold) != (else_good < threshold)), F.lit(False))
    judged = branches.join(nodes, node).select(*node, "segment", own.alias("own"))
    return here.join(judged, [*node, "segment"]).select(
        "host", "segments", "labelled", "liked", F.col("template").alias("parent"), "segment", "own",
        F.concat("template", _next(F.col("segment"), F.col("own"))).alias("template"),
    )


def _branches(rows: DataFrame, z: float, weight: float, threshold: float) -> list[DataFrame]:
    """For each level of the tree the segments with a branch of their own, down to the deepest such level."""
    known = rows.filter("good IS NOT NULL").groupBy("host", "segments").agg(*_labels()).withColumn("template", F.lit(""))
    found, deepest = [], 0
    while True:
        known = stored(_grow(known, len(found), z, weight, threshold), "url-branches")
        if known.isEmpty():
            return found[:deepest]
        found.append(known.filter("own").select("host", F.col("parent").alias("template"), "segment", "own").distinct())
        if not found[-1].isEmpty():
            deepest = len(found)
        known = known.drop("parent", "segment", "own")


def judge_urls(
    pages: DataFrame,
    allow: Sequence[str],
    block: Sequence[str],
    key: str = "page_id",
    url: str = "url",
    good: str | None = None,
    z: float = 2.0,
    weight: float = 4.0,
    threshold: float = 0.5,
) -> DataFrame:
    """For each page its ``key``, host, path, rule, verdict (allow or block), template and purity.

    ``good`` may name a column with labels (1 good, 0 bad, null unknown). 
    Branches need a difference of ``z`` standard errors, and more where they have
    many siblings. The tree grows as deep as labels part; what lies deeper than its
    deepest branch is covered by one wildcard. ``weight`` is how many labels the prior
    counts for; below ``threshold`` a template is blocked. A null url or one
    without ``://`` has an empty host and path and is judged like any other;
    without any label all pages that no rule fits are allowed. Repeated rows stay.
    """
    given = F.col(good).cast("int") if good else F.lit(None).cast("int")
    rows = pages.select(F.col(key).alias("key"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"), given.alias("good"))
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*allow, *block]))
    ruled = F.when(F.col("rule").isNotNull(), F.col("rule").isin(list(allow)).cast("int"))
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    rows = rows.withColumns({"good": F.coalesce("good", ruled), "segments": segments, "template": F.lit("")})
    branches = _branches(rows, z, weight, threshold)
    for level, own in enumerate(branches):
        rows = rows.withColumn("segment", F.get("segments", F.lit(level))).join(own, ["host", "template", "segment"], "left")
        rows = rows.withColumn("template", F.concat("template", _next(F.col("segment"), F.col("own")))).drop("segment", "own")
    rest = F.when(F.size("segments") > len(branches), "/*").otherwise("")
    rows = rows.withColumn("template", F.concat("template", rest)).drop("segments")

    everywhere = rows.agg(*_labels())
    smooth = lambda prior: (F.col("liked") + weight * prior) / (F.col("labelled") + weight)
    prior = F.coalesce(F.try_divide("liked", "labelled"), F.lit(1.0))
    by_host = rows.groupBy("host", "template").agg(*_labels())
    by_template = (
        by_host.groupBy("template").agg(F.sum("labelled").alias("labelled"), F.sum("liked").alias("liked"))
        .join(F.broadcast(everywhere.select(prior.alias("overall"))))
        .select("template", smooth(F.col("overall")).alias("expected"))
    )
    purity = by_host.join(by_template, "template").select("host", "template", smooth(F.col("expected")).alias("purity"))
    learned = F.when(F.col("purity") < threshold, "block").otherwise("allow")
    by_rule = F.when(F.col("rule").isin(list(allow)), "allow").when(F.col("rule").isNotNull(), "block")
    return rows.join(purity, ["host", "template"]).select(
        F.col("key").alias(key), "host", "path", "rule", F.coalesce(by_rule, learned).alias("verdict"), "template", "purity"
    )
