"""URL filtering with a canonical URL blocklist and allow/block rules for hosts and paths.

Both lists are loaded into one blocked Bloom filter, which is probed with each URL's canonical form and
candidate rule keys. Only possible matches reach an exact hash join, which removes false positives.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    left,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from shelfmark.llm.bloom import MAX_BYTES, BlockedBloomFilter
from shelfmark.llm.words import counts_to_offsets
from shelfmark.operators.keyed import union_by_name, with_column_once
from shelfmark.operators.skew import broadcast_or_skew_join, fits_broadcast
from shelfmark.session import materialize

ALLOW, BLOCK = "allow", "block"

# Query parameters used only for traffic attribution.
TRACKING_PARAMETERS = r"utm_\w+|fbclid|gclid|msclkid|ref"

_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Captures the host, path and query after the first `://`.
_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first `://` and `/`, `?` or `#`; empty if absent."""
    return translate(_url_part(url, 1), _ASCII_UPPER, _ASCII_UPPER.lower())


def url_path(url: Column) -> Column:
    """Extract the path between the host and `?` or `#`."""
    return _url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, `www.`, default port, index page, trailing slash, tracking parameters and
    fragment, and sorts the remaining query parameters.
    """
    host = regexp_replace(url_host(url), r"^([^@]*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = regexp_replace(
        regexp_replace(url_path(url), "//+", "/"), r"/(index\.(html?|php))?\z", ""
    )
    ignored_pattern = rf"^(({TRACKING_PARAMETERS})(=|\z)|\z)"
    parameters = F.filter(
        split(_url_part(url, 3), "&"),
        lambda parameter: ~parameter.rlike(ignored_pattern),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(host != "", concat_ws("?", concat(host, path), query))


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame,
    filter_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Classify each page's `url`, adding `host`, `path`, `rule`, `verdict`, `canonical_url` and `listed`.

    `rules` has `host`, `path` and `verdict` columns. A rule matches its host and all subdomains by path
    prefix. The longest rule wins; ties go to the longer host, then to `block`. A page with no matching
    rule is blocked if it is `listed`, meaning a `url` in `blocklist` has the same canonical form.

    A URL that is null or lacks `://` has an empty host and path and is allowed. Rules and blocklist entries
    are deduplicated, and those with nulls are ignored. All pages are retained, including duplicates,
    regardless of URL length. Existing output columns are overwritten, and empty input gives empty output.
    """
    lookup = materialize(_build_rule_lookup(rules, blocklist), "url-entries")
    bloom = BlockedBloomFilter.of(lookup.select(xxhash64("key")), filter_bytes)
    max_labels, path_lengths = lookup.agg(
        F.max("labels"), collect_set("path_length")
    ).first()

    url = col("url").cast("string")
    url_parts = {
        "host": url_host(url),
        "path": url_path(url),
        "canonical_url": canonical_url(url),
    }
    passthrough = pages.drop("rule", "verdict", "listed", *url_parts)
    parsed = passthrough.select(
        struct("*").alias("page"),
        *(part.alias(name) for name, part in url_parts.items()),
    )
    candidate_keys = array_compact(
        array_append(
            _candidate_rule_keys(max_labels or 0, path_lengths),
            _blocklist_key("canonical_url"),
        )
    )
    probed = materialize(_with_bloom_hits(parsed, candidate_keys, bloom), "probed-urls")

    # Resolve each distinct set of hits once, so a hot host contributes only a few rows to the join.
    hits = (
        probed.select("hits")
        .filter("size(hits) > 0")
        .distinct()
        .withColumn("key", explode("hits"))
    )
    confirmed = hits.join(
        lookup.hint("broadcast" if fits_broadcast(lookup) else "shuffle_hash"), "key"
    )
    decisions = confirmed.groupBy("hits").agg(
        F.max("ruling").alias("ruling"), F.max("listed").alias("listed")
    )
    joined = union_by_name(
        broadcast_or_skew_join(probed.filter("size(hits) > 0"), decisions, ["hits"]),
        probed.filter("size(hits) = 0"),
    )

    is_listed = coalesce("listed", lit(False))
    verdict = coalesce("ruling.verdict", when(is_listed, BLOCK).otherwise(ALLOW))
    classified = joined.withColumns({"verdict": verdict, "listed": is_listed})
    return classified.select(
        "page.*", "host", "path", "ruling.rule", "verdict", "canonical_url", "listed"
    )


def _url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)


def _rule_key(host: Column, path: Column) -> Column:
    """Build a rule's lookup key. URL parts never contain `#`, so no rule or blocklist keys collide."""
    return concat(host, lit("#"), path)


def _blocklist_key(canonical: Column | str) -> Column:
    return concat(lit("##"), canonical)


def _build_rule_lookup(rules: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Combine the rules and blocklist into a lookup table by `key`. A greater `ruling` takes precedence."""
    host = url_host(concat(lit("://"), "host"))
    path = col("path")
    rule = concat(host, path).alias("rule")
    valid_rules = rules.select("host", "path", "verdict").dropna().filter(host != "")
    return (
        union_by_name(
            valid_rules.select(
                _rule_key(host, path).alias("key"),
                struct(F.length(rule), F.length(host), rule, "verdict").alias("ruling"),
                size(split(host, r"\.")).alias("labels"),
                F.length(path).alias("path_length"),
            ),
            blocklist.select(
                _blocklist_key(canonical_url(col("url"))).alias("key"),
                lit(True).alias("listed"),
            ),
        )
        .filter("key IS NOT NULL")
        .distinct()
    )


def _candidate_rule_keys(max_labels: int, path_lengths: list[int]) -> Column:
    """Build keys from `host` suffixes of up to `max_labels` labels and `path` prefixes of the given lengths."""
    host, path = col("host"), col("path")
    host_suffixes = array_distinct(
        array(*(substring_index(host, ".", -1 - i) for i in range(max_labels)))
    )
    prefix_lengths = F.filter(
        lit(sorted(path_lengths)).cast("array<int>"),
        lambda length: length <= F.length(path),
    )
    return flatten(
        transform(
            host_suffixes.cast("array<string>"),
            lambda suffix: transform(
                prefix_lengths, lambda length: _rule_key(suffix, left(path, length))
            ),
        )
    )


def _with_bloom_hits(
    df: DataFrame, keys: Column, bloom: BlockedBloomFilter
) -> DataFrame:
    @arrow_udf("array<string>")
    def probe_bloom(probes: pa.Array) -> pa.Array:
        flat_probes = probes.flatten()
        is_hit = bloom.might_contain(flat_probes.field("hash").to_numpy())
        offsets = counts_to_offsets(is_hit)[
            counts_to_offsets(pc.list_value_length(probes).to_numpy())
        ]
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), flat_probes.field("key").filter(is_hit)
        )

    probes = transform(
        keys, lambda key: struct(key.alias("key"), xxhash64(key).alias("hash"))
    )
    return (
        with_column_once(df, "probes", probes)
        .withColumn("hits", probe_bloom("probes"))
        .drop("probes")
    )
