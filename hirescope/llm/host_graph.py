"""Allow and block lists for urls, carried along links between hosts.

Rules name hosts and path prefixes. A page that no rule fits is judged by its
host's place in the link graph: trust flows from hosts with allowed pages along
their links (personalised PageRank), and distrust flows from hosts with blocked
pages against the links, to those that point at them. Where more distrust than
trust arrives, such pages are blocked. What a host starts with does not count
for it: a rule for some of its pages says nothing about the others.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.workspace import materialize

#: (verdict, host and path prefix)
Rule = tuple[str, str]

_LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path; both are empty without a url or a ``://`` in it."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return _lower(part(1)), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none does."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        text, verdict = F.when(fits, rule).otherwise(text), F.when(fits, says).otherwise(verdict)
    return text, verdict


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, weight): the links between different hosts, weighted by
    each one's share of its source's links. Links within a host carry nothing."""
    links = pages.select(F.col("host").alias("source"), F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK), 1))).alias("target"))
    links = links.withColumn("target", _lower(F.col("target"))).where("source != '' AND source != target")
    counted = links.groupBy("source", "target").agg(F.count("*").alias("n"))
    totals = counted.groupBy("source").agg(F.sum("n").alias("all"))
    return counted.join(totals, "source").select("source", "target", (F.col("n") / F.col("all")).alias("weight"))


def spread_from(seeds: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """Personalised PageRank (host, score, arrived) over (source, target, weight)
    links; ``arrived`` is the score without what the host started with.

    Scores start at the seeds, follow links with probability ``damping`` and
    otherwise return to the seeds. Rounds end when the scores change by less
    than ``tolerance`` in sum, which takes at most log(tolerance) / log(damping).
    """
    n = seeds.count()
    start = seeds.select("host", F.lit((1 - damping) / max(n, 1)).alias("score"), F.lit(0.0).alias("arrived"))
    scores, change = start, 1 - damping
    if not n or links.isEmpty():
        return start
    flow = start.select("host", "score")
    while change >= tolerance:  # what each round passes on shrinks by the damping at least
        flow = links.join(flow.withColumnRenamed("host", "source"), "source").groupBy(F.col("target").alias("host")).agg(
            F.sum(damping * F.col("weight") * F.col("score")).alias("score"))
        flow = materialize(flow)
        reached = scores.unionByName(flow.withColumn("arrived", F.col("score")))
        scores = materialize(reached.groupBy("host").agg(F.sum("score").alias("score"), F.sum("arrived").alias("arrived")))
        change = flow.agg(F.sum("score")).first()[0] or 0.0
    return scores


def judge_pages(
    pages: DataFrame, rules: Sequence[Rule], most_distrust: float = 0.5, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
) -> DataFrame:
    """A verdict for every page: (page_id, host, path, rule, verdict, distrust).

    The longest fitting rule decides. Without one, the page is blocked if
    distrust makes up more than ``most_distrust`` of what reaches its host over
    links (the ``distrust`` column), and allowed otherwise: also if nothing
    does. Repeated rows get the same verdict; null html has no links.
    """
    host, path = url_parts(F.col(url_col))
    read = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"), F.col(html_col).alias("html"))
    rule, said = matching_rule(F.col("host"), F.col("path"), rules)
    ruled = read.withColumns({"rule": rule, "said": said})
    links = materialize(host_links(read))
    hosts = materialize(ruled.where("said IS NOT NULL AND host != ''").groupBy("host").agg(
        F.bool_or(F.col("said") == "allow").alias("allowed"), F.bool_or(F.col("said") == "block").alias("blocked")))
    back = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "weight")
    arriving = back.groupBy("source").agg(F.sum("weight").alias("all"))
    back = materialize(back.join(arriving, "source").select("source", "target", (F.col("weight") / F.col("all")).alias("weight")))
    trust = spread_from(hosts.where("allowed AND NOT blocked").select("host"), links)
    distrust = spread_from(hosts.where("blocked AND NOT allowed").select("host"), back)
    both = trust.select("host", F.col("arrived").alias("trust")).join(distrust.select("host", F.col("arrived").alias("distrust")), "host", "full").fillna(0.0)
    share = F.try_divide("distrust", F.col("distrust") + F.col("trust"))  # null where nothing arrives
    rejected = both.select("host", share.alias("distrust")).where(F.col("distrust") > most_distrust)
    judged = ruled.drop("html").join(rejected, "host", "left")
    verdict = F.coalesce("said", F.when(F.col("distrust").isNotNull(), "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "distrust")
