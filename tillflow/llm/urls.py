"""URL classification using host and path rules and a blocklist.

The blocklist may be far too large to broadcast. Its blocked Bloom filter (Putze, Sanders and
Singler, 2007) is small enough, and rules out most URLs without a shuffle. Only candidate matches
are shuffled for an exact hash join with the blocklist. Everything is native Spark SQL.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from tillflow.llm.frames import (
    BROADCAST_BYTES,
    ascii_lower,
    store,
    nest_columns,
    unnest_columns,
)
from tillflow.operators.projection import with_pushdown_barrier
from tillflow.operators.skew import salted_join

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the `path` prefix."""

    verdict: str
    host: str
    path: str


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group_index)


def url_host(url: Column) -> Column:
    """Extract the lowercase host from the first `://` to `/`, `?` or `#`; empty without `://`."""
    return ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, credentials, `www.`, default port, redundant slashes, fragment and tracking
    parameters, and sorts the remaining query parameters.
    """
    host = regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    path = regexp_replace(url_path(url), r"/(?=/|$)", "")
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return concat(nullif(host, lit("")), concat_ws("?", path, query))


def match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the longest matching rule's `name` and `verdict`, or null. Ties go to the first."""
    matches = (
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    return coalesce(*matches, lit(None).cast("struct<name string, verdict string>"))


class BlockedBloomFilter:
    """A Bloom filter of 512-bit blocks. A key sets one bit in each of its block's eight words.

    The size is capped at `BROADCAST_BYTES`. Exceeding capacity only raises the false positive rate.
    """

    WORDS = 8

    def __init__(self, keys: DataFrame, n_keys: int, bits_per_key: float) -> None:
        required_blocks = math.ceil(n_keys * bits_per_key / (64 * self.WORDS))
        self.n_blocks = min(
            max(required_blocks, 1), BROADCAST_BYTES // (8 * self.WORDS)
        )
        key = col(keys.columns[0])
        words = (bit_or(bit).alias(name) for name, bit in self._bits(key).items())
        self._blocks = store(
            keys.groupBy(self._block(key).alias("_block")).agg(*words)
        ).rows

    def _block(self, key: Column) -> Column:
        return pmod(xxhash64(key), lit(self.n_blocks))

    def _bits(self, key: Column) -> dict[str, Column]:
        key_hash = xxhash64(lit("bits"), key)
        one = lit(1).cast("long")
        shifts = (
            shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63)
            for i in range(self.WORDS)
        )
        return {
            f"_word{i}": call_function("shiftleft", one, shift.cast("int"))
            for i, shift in enumerate(shifts)
        }

    def probe(self, df: DataFrame, key: Column, output_col: str) -> DataFrame:
        """Add a boolean membership column, with few false positives and no false negatives."""
        bit_checks = (
            col(word).bitwiseAND(bit) != 0 for word, bit in self._bits(key).items()
        )
        might_contain = coalesce(
            reduce(operator.and_, bit_checks, key.isNotNull()), lit(False)
        )
        joined = df.join(
            broadcast(self._blocks), self._block(key) == col("_block"), "left"
        )
        return joined.withColumn(output_col, might_contain).drop(*self._blocks.columns)


def _with_blocklist_flag(
    df: DataFrame, blocklist: DataFrame, bits_per_key: float
) -> DataFrame:
    """Add a `listed` flag that is true when `canonical_url` is in the canonicalized blocklist."""
    canonical_urls = blocklist.select(canonical_url(col("url")).alias("canonical_url"))
    blocked_urls = store(canonical_urls.dropna().distinct(), n=count("*"))
    bloom = BlockedBloomFilter(
        blocked_urls.rows, blocked_urls.measures["n"], bits_per_key
    )
    probed = bloom.probe(df, col("canonical_url"), "possible")

    candidates = probed.where("possible")
    lookup = blocked_urls.rows.withColumn("listed", lit(True)).hint("shuffle_hash")
    url_flags = store(
        candidates.groupBy("canonical_url")
        .count()
        .join(lookup, "canonical_url", "left")
    )
    checked = salted_join(candidates, url_flags.rows, ["canonical_url"], "count")
    unmatched = probed.where(~col("possible"))
    return checked.unionByName(unmatched, allowMissingColumns=True).fillna(
        {"listed": False}
    )


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    bits_per_key: float = 12,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `canonical_url` and `listed` to rows with a `url`.

    The longest matching rule takes precedence. If none matches, a page is blocked when its
    canonical URL equals that of a `url` in `blocklist`. A null URL, or one without `://`, has an
    empty host and path and is allowed. Each input row produces exactly one output row, even with
    duplicates on either side. An empty blocklist blocks nothing. Existing columns with the same
    names are overwritten.
    """
    url = col("url")
    df = with_pushdown_barrier(
        nest_columns(pages, url=url), canonical_url=canonical_url(url)
    )
    df = _with_blocklist_flag(df, blocklist, bits_per_key)
    df = df.withColumns({"host": url_host(url), "path": url_path(url)})
    df = df.withColumn("fitting", match_longest_rule(col("host"), col("path"), rules))
    blocklist_verdict = when(col("listed"), BLOCK).otherwise(ALLOW)
    classified = df.withColumns(
        {
            "rule": col("fitting.name"),
            "verdict": coalesce("fitting.verdict", blocklist_verdict),
        }
    )
    return unnest_columns(
        classified, "host", "path", "rule", "verdict", "canonical_url", "listed"
    )
