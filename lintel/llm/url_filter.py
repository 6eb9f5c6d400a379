"""Allow or block pages by URL, using a small set of site-level rules and a URL blocklist of any size.

Joining directly against the blocklist would shuffle every page even though few match. Instead, a blocked Bloom filter
of the blocklist's canonical URLs rules out most pages map-side. Only possible hits are hash joined with the blocklist,
which eliminates the false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from lintel.llm.bloom import BlockedBloomFilter
from lintel.llm.joins import skew_aware_lookup
from lintel.llm.urls import canonical_url, url_host, url_path
from lintel.sources.scratch import stage

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """Assigns ``verdict`` to URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_url: int = 12,
) -> DataFrame:
    """Return a ``verdict`` for each row of ``pages`` (``page_id``, ``url``), with the columns that explain it.

    The longest matching ``rule`` takes precedence, with ties going to the first. If no rule matches, a page is blocked
    when it is ``listed``, meaning its ``canonical_url`` matches that of a ``url`` in ``blocklist``, ignoring the
    scheme. ``possible_hit`` is the Bloom filter result and the only column affected by ``bits_per_url``. ``host`` and
    ``path`` are the values the rules were matched against.

    A null URL, or one without ``://``, has an empty host and path, is never listed and is allowed. Duplicate rows and
    rows with a null id are classified normally; the blocklist is deduplicated. Other columns are ignored. An empty
    blocklist blocks nothing, and empty input returns no rows.
    """
    url = col("url").cast("string")
    canonical = canonical_url(url, with_scheme=False).alias("canonical_url")
    blocked_urls = stage(blocklist.select(canonical).distinct()).dropna()
    parsed = pages.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path"), canonical
    )
    bloom = BlockedBloomFilter.of(blocked_urls, "canonical_url", bits_per_url)
    probed = stage(bloom.probe(parsed, "canonical_url", "possible_hit"))

    lookup = blocked_urls.withColumn("listed", lit(True))
    joined = skew_aware_lookup(
        probed.filter("possible_hit"), lookup, "canonical_url", strategy="shuffle_hash"
    )
    flagged = joined.unionByName(
        probed.filter("NOT possible_hit"), allowMissingColumns=True
    ).fillna({"listed": False})

    rule = _match_longest_rule(rules)
    verdict = coalesce(rule["verdict"], when(col("listed"), BLOCK).otherwise(ALLOW))
    decision_cols = (rule["name"].alias("rule"), verdict.alias("verdict"))
    return flagged.select(
        "page_id",
        "host",
        "path",
        *decision_cols,
        "canonical_url",
        "possible_hit",
        "listed",
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    matches = (
        when(
            rule.fits(col("host"), col("path")),
            struct(lit(str(rule)), lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    )
    return coalesce(*matches, lit(None)).cast("struct<name string, verdict string>")
