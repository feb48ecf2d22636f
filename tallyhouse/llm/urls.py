"""URL filter: judges addresses by rules and, elsewhere, by what a site's path templates led to.

Only Spark's own functions are used.  Per host, the segments of all paths
form a tree by depth.  A segment that holds a fair share of the host's rows at
its depth stays as it is; all rarer ones (ids, dates, titles) become ``*``.
Sibling templates of one shape whose blocked shares don't differ
significantly are merged.  A template is rejected when its smoothed share of
blocked labels is high.  Without labels a template is allowed.

A null address, or one without ``://``, has an empty host and path.  Repeated
rows are judged alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.licenses import lower_ascii

#: host/path prefix, verdict.  A rule holds for the host and all its subdomains; the longest wins.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: Least share of a host's rows at one depth for a segment to stay literal (so at most 50 can), and least rows.
LITERAL_SHARE, LITERAL_ROWS = 0.02, 5
#: Labels that the general blocked share counts as, and the share from which a template is rejected.
PRIOR_LABELS = 5.0
REJECT_FROM = 0.5
#: Standard errors within which two blocked shares count as alike.
ALIKE = 1.96


def url_host(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """From after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule that fits, else null."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def path_templates(urls: DataFrame) -> DataFrame:
    """``urls`` (with ``host`` and ``path``) plus ``template``: the path with its variable segments as ``*``."""
    split = urls.withColumn("_segments", F.split(F.regexp_replace("path", "^/", ""), "/"))
    nodes = (
        split.select("host", F.posexplode("_segments").alias("depth", "segment"))
        .groupBy("host", "depth", "segment")
        .agg(F.count("*").alias("n"))
    )
    rows_at_depth = nodes.groupBy("host", "depth").agg(F.sum("n").alias("all"))
    literals = (
        nodes.join(rows_at_depth, ["host", "depth"])
        .where((F.col("n") >= LITERAL_ROWS) & (F.col("n") >= LITERAL_SHARE * F.col("all")))
        .groupBy("host")
        .agg(F.collect_list(F.concat_ws("/", "depth", "segment")).alias("_literals"))
    )
    template = F.array_join(
        F.transform(
            "_segments",
            lambda s, i: F.when(F.array_contains("_literals", F.concat_ws("/", i, s)), s).otherwise("*"),
        ),
        "/",
    )
    return (
        split.join(literals, "host", "left")
        .withColumn("template", F.concat(F.lit("/"), template))
        .select(*urls.columns, F.coalesce("template", F.regexp_replace("path", "[^/]+", "*")).alias("template"))
    )


def rejected_templates(templates: DataFrame) -> DataFrame:
    """(host, template) to reject, from rows of ``host``, ``template`` and ``blocked`` (true, false or null)."""
    branches = (
        templates.groupBy("host", "template")
        .agg(F.count("blocked").alias("labels"), F.count_if("blocked").alias("hits"))
        .where("labels > 0")
        .withColumn("shape", F.size(F.split("template", "/")))
    )
    siblings = branches.groupBy("host", "shape").agg(
        F.sum("labels").alias("all_labels"), F.sum("hits").alias("all_hits")
    )
    general = branches.agg((F.sum("hits") / F.sum("labels")).alias("general"))
    pooled = F.col("all_hits") / F.col("all_labels")
    error = F.sqrt(pooled * (1 - pooled) / F.col("labels"))
    alike = F.abs(F.col("hits") / F.col("labels") - pooled) <= ALIKE * error
    hits = F.when(alike, F.col("all_hits")).otherwise(F.col("hits"))
    labels = F.when(alike, F.col("all_labels")).otherwise(F.col("labels"))
    purity = (hits + PRIOR_LABELS * F.col("general")) / (labels + PRIOR_LABELS)
    return (
        branches.join(siblings, ["host", "shape"])
        .join(F.broadcast(general))
        .where(purity >= REJECT_FROM)
        .select("host", "template")
    )


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Verdict for each page's ``url``: page_id, host, path, rule, verdict and template.

    Where a rule fits, it decides, and its verdict is also the label from
    which the templates of that host are judged.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = path_templates(urls).withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    judged = judged.withColumn("_ruled", by_rule)
    rejected = rejected_templates(judged.withColumn("blocked", F.col("_ruled") == "block"))
    return judged.join(rejected.withColumn("_rejected", F.lit("block")), ["host", "template"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("_ruled", "_rejected", F.lit("allow")).alias("verdict"), "template"
    )
