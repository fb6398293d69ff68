"""Allow and block rules for urls, carried over to the pages that redirects and canonical links equate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowguard.llm.components import components

_ATTRIBUTE = r"""(?is)\b{name}\s*=\s*["']?\s*([^"'\s>]+)"""


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def resource(url: Column) -> Column:
    """The url without its fragment, its host in lower case: what a server is asked for."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    scheme = lower_ascii(F.regexp_extract(url, r"(?s)^(.*?)://", 1))
    return F.coalesce(F.concat(scheme, F.lit("://"), url_host(url), rest), F.lit("://"))


def page_links(pages: DataFrame) -> DataFrame:
    """(url, target) of the canonical link and the redirect that each page's ``html`` declares."""
    tags = F.regexp_extract_all("html", F.lit(r"(?is)<(?:link|meta)\b[^>]*>"), F.lit(0))
    tag = F.col("tag")
    href = F.when(
        F.lower(F.regexp_extract(tag, _ATTRIBUTE.format(name="rel"), 1)) == "canonical",
        F.regexp_extract(tag, _ATTRIBUTE.format(name="href"), 1),
    ).when(
        F.lower(F.regexp_extract(tag, _ATTRIBUTE.format(name="http-equiv"), 1)) == "refresh",
        F.regexp_extract(tag, r"""(?is)\burl\s*=\s*["']?\s*([^"'\s>]+)""", 1),
    )
    scheme, host = F.regexp_extract("url", r"(?s)^(.*?)://", 1), url_host(F.col("url"))
    folder = F.regexp_replace(url_path(F.col("url")), r"[^/]*$", "")
    target = F.replace("href", F.lit("&amp;"), F.lit("&"))
    return (
        pages.where(F.col("url").contains("://"))
        .select("url", F.explode(tags).alias("tag"))
        .withColumn("href", href)
        .where("href != ''")
        .select(
            "url",
            F.when(target.contains("://"), target)
            .when(target.startswith("//"), F.concat(scheme, F.lit(":"), target))
            .when(target.startswith("/"), F.concat(scheme, F.lit("://"), host, target))
            .otherwise(F.concat(scheme, F.lit("://"), host, F.when(folder == "", "/").otherwise(folder), target))
            .alias("target"),
        )
    )


def matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, path, rule, verdict) of the distinct hosts and paths that a rule fits.

    A rule fits its ``host`` and all subdomains where the path starts with the
    rule's; the longest rule wins, and of two equal ones the one that allows.
    """
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    rule = rules.select(
        F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict")
    )
    text = F.concat("rule_host", "rule_path")
    return (
        urls.select("host", "path").distinct()
        .select("host", "path", F.explode(suffixes).alias("rule_host"))
        .join(rule, "rule_host")
        .where(F.startswith("path", "rule_path"))
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length(text), F.col("rule_verdict") == "allow", text.alias("rule"), "rule_verdict")).alias("best"))
        .select("host", "path", F.col("best.rule").alias("rule"), F.col("best.rule_verdict").alias("verdict"))
    )


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """One row per page with the host and path of its ``url``, the rule that fits and a verdict.

    ``rules`` has columns host, path and verdict (allow or block). A url
    without a rule takes over the decisions of the urls that ``links`` (url,
    target; by default those the pages declare) equates with it, directly or
    through others: allow if a rule allows one of them, else block if a rule
    blocks one, else allow. A url that is null or has no ``://`` has an empty
    host and path, and is allowed. Repeated pages are judged alike.
    """
    url = F.col("url").cast("string")
    asked = pages.select("page_id", resource(url).alias("node"), url_host(url).alias("host"), url_path(url).alias("path"))
    links = page_links(pages) if links is None else links
    aliases = components(links.select(resource(F.col("url")).alias("a"), resource(F.col("target")).alias("b")))
    known = aliases.select("*", url_host(F.col("node")).alias("host"), url_path(F.col("node")).alias("path"))
    decided = (
        known.join(matching_rules(known, rules), ["host", "path"])
        .groupBy("component")
        .agg(F.min("verdict").alias("alias_verdict"))  # allow comes before block
    )
    taken_over = aliases.join(decided, "component").select("node", "alias_verdict")
    return (
        asked.join(matching_rules(asked, rules), ["host", "path"], "left")
        .join(taken_over, "node", "left")
        .select("page_id", "host", "path", "rule", F.coalesce("verdict", "alias_verdict", F.lit("allow")).alias("verdict"))
    )
