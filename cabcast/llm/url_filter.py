"""Verdicts on URLs from host and path rules and a list of blocked URLs.

The list can be long.  A blocked Bloom filter of it (one machine word per URL, several bits
in that word) is held against every URL first; the few that pass are looked up exactly, so no
verdict rests on a false positive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcast.llm.storage import small, stored

#: Listed URLs per 64-bit word of the filter, and bits that each sets.
URLS_PER_WORD, BITS = 5, 6


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased;
    empty for null or without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """Host without a leading ``www.`` and path without trailing slashes: the same for the
    usual spellings of one address."""
    return F.concat(F.regexp_replace(host_of(url), r"^www\.", ""), F.regexp_replace(path_of(url), "/+$", ""))


def _bits(key: Column) -> Column:
    """The bits that a key sets in its word."""
    mask = F.lit(0).cast("long")
    spread = F.xxhash64(key, F.lit("bits"))
    for k in range(BITS):
        place = F.shiftrightunsigned(spread, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return mask


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str, str]],
               url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` are (verdict, host, path): a rule fits its host and all subdomains if the path
    starts with the rule's path; the longest rule that fits decides.  Without one, a URL is
    blocked if its canonical form is in ``listed`` (column ``url``, any spelling) and else
    allowed.  Null URLs have an empty host and path and are allowed.  Repeated rows stay; an
    empty list blocks nothing; columns of ``pages`` named like the new ones are replaced.
    """
    keys = stored(listed.where(F.col("url").isNotNull()).select(canonical(F.col("url")).alias("listed_url"))
                  .distinct(), "listed_urls")
    words = max(1, keys.count() // URLS_PER_WORD)
    place = lambda key: F.pmod(F.xxhash64(key), F.lit(words))
    bloom = small(stored(keys.groupBy(place(F.col("listed_url")).alias("bloom_word"))
                         .agg(F.bit_or(_bits(F.col("listed_url"))).alias("bloom_bits")), "bloom_filter"))

    url = F.col(url_col)
    fitting = F.lit(None).cast("string")
    verdict = F.lit(None).cast("string")
    for says, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.endswith(F.col("host"), F.lit("." + host))) & F.startswith(F.col("path"), F.lit(path))
        fitting = F.when(fits, host + path).otherwise(fitting)
        verdict = F.when(fits, says).otherwise(verdict)
    judged = (pages.withColumn("host", host_of(url)).withColumn("path", path_of(url))
              .withColumn("rule", fitting).withColumn("verdict", verdict)
              .withColumn("canonical_key", canonical(url)).withColumn("bloom_key", place(F.col("canonical_key"))))
    mask = _bits(F.col("canonical_key"))
    possible = (judged.join(bloom, F.col("bloom_key") == F.col("bloom_word"), "left")
                # Only possible hits keep their key for the exact join; the others get keys that
                # match nothing and spread over all tasks.
                .withColumn("lookup", F.when(F.col("verdict").isNull() & F.col(url_col).isNotNull()
                                             & (F.col("bloom_bits").bitwiseAND(mask) == mask), F.col("canonical_key"))
                            .otherwise(F.concat(F.lit("://"), F.monotonically_increasing_id()))))
    return (possible.join(small(keys), F.col("lookup") == F.col("listed_url"), "left")
            .withColumn("verdict", F.coalesce("verdict", F.when(F.col("listed_url").isNotNull(), "block").otherwise("allow")))
            .drop("canonical_key", "bloom_key", "bloom_word", "bloom_bits", "lookup", "listed_url"))
