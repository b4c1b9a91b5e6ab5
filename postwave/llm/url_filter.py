"""URL verdicts: host and path rules first, then a list of blocked canonical URLs.

The list is searched in two steps.  A blocked Bloom filter of at most
``MAX_BLOCKS`` rows, built by one aggregation, is broadcast and clears most
URLs without a shuffle.  Only possible hits reach the exact join with the
list, which removes the filter's false positives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A block has one 32-bit word per hash function; a URL sets one bit in each.
WORDS = 8
# The broadcast filter never exceeds 2**18 rows of nine numbers; a longer
# list fills it more densely, which costs false positives but no hits.
MAX_BLOCKS = 1 << 18
URLS_PER_BLOCK = 16

# Query parameters that name a campaign or referrer, not a page.
TRACKING = r"^(utm_[^=]*|ref|fbclid|gclid)(=|$)"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host, its subdomains and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to a slash, query or fragment, in lower case; else empty."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """The part between host and query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Host and path without scheme, ``www.``, closing slash, fragment and tracking parameters."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING)))
    return F.concat(
        F.regexp_replace(url_host(url), r"^www\.", ""), F.regexp_replace(url_path(url), r"/+$", ""),
        F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def _matching_rule(host: Column, path: Column, rules: list[UrlRule], value) -> Column:
    out = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (len(r.host) + len(r.path), len(r.host), r.host, r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        out = F.when(fits, F.lit(value(r))).otherwise(out)
    return out


def _bits(url: Column) -> list[Column]:
    h = F.xxhash64(url, F.lit("bits"))
    return [F.call_function("shiftleft", F.lit(1), F.shiftright(h, 5 * i).bitwiseAND(31).cast("int")) for i in range(WORDS)]


def _filter_of(listed: DataFrame, blocks: int) -> DataFrame:
    """One row per non-empty block: its number and its words."""
    bits = listed.select(F.pmod(F.xxhash64("listed_url"), F.lit(blocks)).alias("block"),
                         *[b.alias(f"w{i}") for i, b in enumerate(_bits(F.col("listed_url")))])
    return bits.groupBy("block").agg(*[F.bit_or(f"w{i}").alias(f"w{i}") for i in range(WORDS)])


def judge_urls(pages: DataFrame, rules: list[UrlRule], listed: DataFrame, url: str = "url", listed_url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``listed`` and ``verdict`` (``allow`` or ``block``) to every page.

    The longest fitting rule decides; without one, a page is blocked when its
    canonical URL is in ``listed``.  ``rules`` is configuration and becomes
    one SQL expression.  A null URL or one without ``://`` has an empty host
    and path, fits no rule and is never listed.  Every row is kept once, also
    when the list repeats a URL; columns of ``pages`` named like a result are
    replaced.
    """
    listed = listed.select(canonical_url(F.col(listed_url)).alias("listed_url")).where("listed_url <> ''").distinct()
    wanted = listed.count() // URLS_PER_BLOCK
    blocks = min(MAX_BLOCKS, 1 << wanted.bit_length())
    seen = pages.withColumns({
        "host": url_host(F.col(url)), "path": url_path(F.col(url)), "_canonical": canonical_url(F.col(url))})
    seen = seen.withColumns({
        "rule": _matching_rule(F.col("host"), F.col("path"), rules, lambda r: r.host + r.path),
        "verdict": _matching_rule(F.col("host"), F.col("path"), rules, lambda r: r.verdict),
        "_block": F.pmod(F.xxhash64("_canonical"), F.lit(blocks))})
    words = _filter_of(listed, blocks).select(F.col("block").alias("_block"), F.array(*[f"w{i}" for i in range(WORDS)]).alias("_words"))
    passes = F.lit(True)
    for i, bit in enumerate(_bits(F.col("_canonical"))):
        passes = passes & (F.col("_words")[i].bitwiseAND(bit) != 0)
    seen = seen.join(F.broadcast(words), "_block", "left").withColumn("_possible", F.coalesce(passes, F.lit(False)))
    cleared = seen.where(~F.col("_possible")).withColumn("listed", F.lit(False))
    exact = listed.select(F.col("listed_url").alias("_canonical"), F.lit(True).alias("_listed"))
    checked = seen.where("_possible").join(exact, "_canonical", "left").withColumn("listed", F.coalesce("_listed", F.lit(False)))
    both = cleared.unionByName(checked.drop("_listed"))
    verdict = F.coalesce("verdict", F.when(F.col("listed"), "block").otherwise("allow"))
    return both.withColumn("verdict", verdict).drop("_block", "_words", "_possible", "_canonical")
