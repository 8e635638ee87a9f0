"""URL filtering that follows redirects and canonical links.

Rules name a host and a path prefix. A url that no rule fits takes over the
block of any url that it is an alias of: the urls connected by redirects and
canonical links form one group. An explicit allow keeps its url allowed and
blocks nothing. DataFrame operations only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm.components import connected_components
from txnflow.session import materialize

# (verdict, host, path prefix)
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z
    lower-cased; empty for null and for urls without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), CAPITALS, CAPITALS.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty like the host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct (verdict, rule), else null. A
    rule fits its host and all subdomains if the path starts with its prefix;
    of equally long rules, an allow goes first."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, own, prefix in sorted(rules, key=lambda r: (len(r[1] + r[2]), r[0] == "allow")):
        fits = ((host == own) | host.endswith("." + own)) & path.startswith(prefix)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(own + prefix).alias("rule"))).otherwise(found)
    return found


def _resolved(target: Column, base: Column) -> Column:
    """A link target as a full url, as seen from the page at ``base``."""
    site = F.regexp_extract(base, r"(?s)\A(.*?://[^/?#]*)", 1)
    path = url_path(base)
    folder = F.when(path == "", F.lit("/")).otherwise(F.regexp_replace(path, r"[^/]*\z", ""))
    full = (
        F.when(target.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(target.startswith("/"), F.concat(site, target))
        .when(target.startswith("?") | target.startswith("#"), F.concat(site, path, F.when(target.startswith("#"), F.regexp_extract(base, r"(?s)\A[^?#]*(\?[^#]*)", 1)).otherwise(F.lit("")), target))
        .otherwise(F.concat(site, folder, target))
    )
    # "." and ".." name folders, also at the end.
    names = F.split(F.regexp_replace(url_path(full), r"(/\.\.?)\z", "$1/"), "/")
    names = F.aggregate(names, F.array().cast("array<string>"), lambda way, x: F.when(x == "..", F.slice(way, 1, F.greatest(F.size(way) - 1, F.lit(1)))).when(x == ".", way).otherwise(F.concat(way, F.array(x))))
    clean = F.concat(F.regexp_extract(full, r"(?s)\A(.*?://[^/?#]*)", 1), F.array_join(names, "/"), F.regexp_extract(full, r"(?s)\A.*?://[^?#]*(.*)", 1))
    return F.when(url_path(full).rlike(r"/\.\.?(/|\z)"), clean).otherwise(full)


def alias_links(pages: DataFrame) -> DataFrame:
    """Links (source, target) from each page's url to the canonical url and
    the redirect target that its html names, relative ones resolved against it."""
    targets = F.array(F.regexp_extract("html", CANONICAL, 1), F.regexp_extract("html", REFRESH, 1))
    # Most pages name neither; a plain search is cheaper than the patterns.
    named = pages.where("url is not null and html is not null").where(F.lower("html").contains("canonical") | F.lower("html").contains("refresh"))
    links = named.select(F.col("url").alias("source"), F.explode(targets).alias("target")).where("target <> ''")
    target = F.regexp_replace("target", "(?i)&(amp|#38|#x26);", "&")
    return links.select("source", _resolved(target, F.col("source")).alias("target"))


def _node(url: Column) -> Column:
    """What names the same resource: host, path and query, without scheme,
    fragment and a closing slash."""
    return F.concat(url_host(url), F.regexp_replace(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^#]*)", 1), r"/\z", ""))


def judge_urls(pages: DataFrame, links: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Verdict for every row of ``pages`` (page_id, url): (page_id, host, path,
    rule, verdict, group).

    ``rule`` is the longest fitting rule, else null. Without one the verdict is
    ``block`` if a url of the same alias group is blocked by a rule, be it a
    page or only the end of a link, and else ``allow``. ``links`` (source,
    target) are redirects and canonical links; null ones and urls without
    ``://`` link nothing. ``group`` names the alias group, null for urls
    without links. Null urls have empty host and path and are allowed. Each
    input row gives one row.
    """
    both = links.where("instr(source, '://') > 0 and instr(target, '://') > 0")
    edges = materialize(both.select(_node(F.col("source")).alias("u"), _node(F.col("target")).alias("v"), "source", "target"), "alias-links")
    groups = materialize(connected_components(edges.select("u", "v")), "alias-groups")
    ends = edges.select(F.explode(F.array(F.struct(F.col("u").alias("node"), F.col("source").alias("url")), F.struct(F.col("v").alias("node"), F.col("target").alias("url")))).alias("e")).select("e.*")
    blocked = ends.where(matching_rule(url_host(F.col("url")), url_path(F.col("url")), rules)["verdict"] == "block")
    blocked = blocked.join(groups, "node").select("component").distinct().withColumn("blocked", F.lit(True))
    aliases = groups.join(blocked, "component", "left").select("node", F.col("component").alias("group"), "blocked")

    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), _node(F.col("url")).alias("node"))
    judged = judged.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules)).join(aliases, "node", "left")
    verdict = F.coalesce("match.verdict", F.when(F.col("blocked"), "block"), F.lit("allow"))
    return judged.select("page_id", "host", "path", F.col("match.rule").alias("rule"), verdict.alias("verdict"), "group")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts for all ``pages`` under RULES, with the links in their html."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return judge_urls(pages, alias_links(pages), RULES)
