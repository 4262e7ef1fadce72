"""Block and allow rules for URLs that also reach their aliases.

Pages are tied to the addresses that they redirect to, that they name as canonical, and that they
are variants of. A decision made by a rule for one address holds for its whole connected component,
unless a rule decides otherwise for an address itself; an explicit allow outweighs blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerloom.llm.batches import read_table
from ledgerloom.operators.components import connected_components
from ledgerloom.sources.tables import stored

# The rules of the standard filter: verdict, host, start of the path.
STANDARD_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"),
                  ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: str | Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, CAPITALS, SMALL), F.lit(""))


def path_of(url: str | Column) -> Column:
    """From the end of the host to the next ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def plain_address(url: str | Column) -> Column:
    """The address that variants share: no ``www.`` or ``m.``, fragment or ``.html``.

    The query stays, since it often says which page is meant.
    """
    host = F.regexp_replace(host_of(url), r"^(www|m|mobile)\.(?=.*\.)", "")
    return F.concat(F.lit("https://"), host, F.regexp_replace(path_of(url), r"(/index)?\.html?$|/$", ""),
                    F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1))


def without_dots(address: Column) -> Column:
    """``address`` with the path's ``.`` and ``..`` steps taken."""
    parts = F.split(F.regexp_replace(path_of(address), r"/(\.\.?)$", "/$1/"), "/")
    taken = F.aggregate(parts, F.array().cast("array<string>"), lambda done, part: F.when(
        part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).when(part == ".", done)
        .otherwise(F.concat(done, F.array(part))))
    return F.concat(F.regexp_extract(address, r"(?s)^.*?://[^/?#]*", 0), F.array_join(taken, "/"),
                    F.regexp_extract(address, r"(?s)^[^?#]*(.*)$", 1))


def resolved(target: Column, url: str) -> Column:
    """The whole address that ``target`` stands for on the page ``url``."""
    site = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)
    folder = F.regexp_extract(path_of(url), r"(?s)^.*/", 0)
    whole = F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target) \
        .when(target.startswith("//"), F.concat(F.regexp_extract(url, r"(?s)^(.*?:)//", 1), target)) \
        .when(target.startswith("/"), F.concat(site, target)) \
        .when(target.startswith("?"), F.concat(site, path_of(url), target)) \
        .when(target.startswith("#"), F.concat(F.regexp_extract(url, r"(?s)^[^#]*", 0), target)) \
        .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), target))
    return F.when(whole.rlike(r"^[^?#]*/\.\.?([/?#]|$)"), without_dots(whole)).otherwise(whole)


def page_links(pages: DataFrame) -> DataFrame:
    """Edges ``a, b`` from each URL to its redirects, canonical links and plain address."""
    tags = F.regexp_extract_all("html", F.lit(r"(?i)<(?:link|meta)\b[^>]*>"), F.lit(0))
    canonical = F.filter(tags, lambda t: t.rlike(r"(?i)\brel\s*=\s*[\"']?canonical\b"))
    refresh = F.filter(tags, lambda t: t.rlike(r"(?i)\bhttp-equiv\s*=\s*[\"']?refresh\b"))
    targets = F.concat(
        F.transform(canonical, lambda t: F.regexp_extract(t, r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)),
        F.transform(refresh, lambda t: F.regexp_extract(t, r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)))
    absolute = F.transform(F.filter(targets, lambda t: t != ""), lambda t: resolved(t, "url"))
    named = F.filter(absolute, lambda t: t.contains("://"))
    return pages.where("url like '%://%'").select(
        F.col("url").alias("a"),
        F.explode(F.array_union(F.array(plain_address("url")), F.coalesce(named, F.array().cast("array<string>"))))
        .alias("b"))


def matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each distinct ``url``: ``url, rule, verdict``; no row where none fits.

    ``rules`` has ``verdict, host, path``. Of rules of the same length the alphabetically last wins,
    and ``allow`` over ``block`` for the same address.
    """
    labels = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    places = urls.select("url").distinct().select("url", host_of("url").alias("host"), path_of("url").alias("path"))
    named = rules.select(F.col("host").alias("end"), F.col("path").alias("opening"), "verdict",
                         F.concat("host", "path").alias("rule")).distinct()
    fitting = places.select("url", "path", F.explode(ends).alias("end")).join(named, "end") \
        .where(F.startswith("path", "opening"))
    best = F.max(F.struct(F.length("rule").alias("size"), "rule", (F.col("verdict") == "allow").alias("allow"),
                          "verdict")).alias("best")
    return fitting.groupBy("url").agg(best).select("url", "best.rule", "best.verdict")


def filter_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Judge every row of ``pages(page_id, url, html)``: ``page_id, host, path, rule, verdict``.

    ``rule`` is null where no rule fits the URL itself; then the verdict is ``allow`` if a rule
    allows any address of its component, else ``block`` if one blocks any, else ``allow``. A null
    URL, or one without ``://``, has an empty host and path and is allowed. Repeated pages stay.
    """
    links = stored(page_links(pages).distinct())
    groups = stored(connected_components(links))
    judged = stored(matching_rules(groups.select(F.col("node").alias("url")), rules))
    inherited = groups.join(judged, groups["node"] == judged["url"]).groupBy("component") \
        .agg(F.min("verdict").alias("inherited"))  # allow sorts before block
    aliases = groups.join(inherited, "component").select(F.col("node").alias("url"), "inherited")
    # A URL that is its own plain address and has no links is in no component.
    own = matching_rules(pages, rules)
    return pages.select("page_id", "url").join(own, "url", "left").join(aliases, "url", "left").select(
        "page_id", host_of("url").alias("host"), path_of("url").alias("path"), "rule",
        F.coalesce("verdict", "inherited", F.lit("allow")).alias("verdict"))


def url_verdicts_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all pages by the standard rules."""
    rules = spark.createDataFrame(STANDARD_RULES, "verdict string, host string, path string")
    return filter_urls(read_table(spark, folder, "pages"), rules)
