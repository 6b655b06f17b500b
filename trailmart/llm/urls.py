"""Classify URLs against site rules and a blocklist, using a Bloom filter followed by an exact join.

Rules and blocklisted URLs share one lookup table. Each URL generates a few candidate join keys, and
the Bloom filter rules out most URLs before the join. Only possible matches reach the hash join, which
removes the false positives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmart.llm import bloom
from trailmart.llm.columns import (
    ascii_lower,
    let,
    to_valid_text,
    unique_column_name,
    with_lookup_value,
)
from trailmart.operators.joins import SaltedTable, task_count
from trailmart.sources import scratch

ALLOW, BLOCK = "allow", "block"
# Target bytes of the lookup table per task on the build side of the hash join.
HASH_TABLE_BYTES = 64 * 2**20
# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETER = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid|mc_cid|mc_eid)(=|\z)"
_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first `://` and the next `/`, `?` or `#`. Empty without `://`."""
    return let(F.regexp_extract(url, _HOST_PATH_QUERY, 1), ascii_lower)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return F.regexp_extract(url, _HOST_PATH_QUERY, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Strips the scheme, userinfo, `www.`, default port, fragment, tracking parameters, `index.html` and redundant
    slashes. Percent-decodes the path, resolves its dot segments and sorts the query parameters.
    """

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(F.array_append(acc, segment))

    host = F.regexp_replace(
        url_host(url), r"(?s)^(.*@)?(www\.)?|\.?(:80|:443|:)?\z", ""
    )
    path = let(
        url_path(url),
        lambda raw: F.coalesce(
            F.try_url_decode(F.replace(raw, F.lit("+"), F.lit("%2B"))), raw
        ),
    )
    segments = F.filter(F.split(path, "/"), lambda segment: ~segment.isin("", "."))
    resolved = F.aggregate(segments, F.array().cast("array<string>"), resolve_segment)
    normalized_path = F.regexp_replace(
        F.array_join(resolved, "/"), r"(^|/)index\.html?\z", ""
    )
    params = F.split(F.regexp_extract(url, _HOST_PATH_QUERY, 3), "&")
    params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER)
    )
    query = F.array_join(F.sort_array(params), "&")
    path_and_query = F.concat(
        F.lit("/"), normalized_path, F.regexp_replace(query, r"(?s)^(?=.)", "?")
    )
    return let(
        host,
        lambda hostname: F.when(hostname != "", F.concat(hostname, path_and_query)),
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame,
    url_col: str = "url",
    filter_bytes: int = bloom.MAX_BYTES,
) -> DataFrame:
    """Add host, path, canonical_url, rule (like `example.com/en/`, or null), listed and verdict.

    `rules` has host, path and verdict. A rule fits its host and all subdomains if the URL's path starts
    with the rule's. The longest fitting rule decides; a tie goes to the longer host, then to blocking.
    Where no rule fits, a URL is blocked if it equals one in the column `url` of `listed`, both in canonical form.

    A null URL, or one without `://`, has an empty host and path and is allowed. Rules without a host or a
    known verdict and listed URLs without a host are ignored; a rule's null path fits every path. Any table
    may be empty or repeat rows. `filter_bytes` bounds what is broadcast and never changes a verdict.
    """
    lookup = scratch.materialize(_build_lookup_table(rules, blocklist))
    bloom_filter = bloom.BlockedBloomFilter(
        lookup, scratch.stored_rows(lookup), filter_bytes
    )
    # Safe to collect: these sets are bounded by the longest rule, not by the number of rules.
    label_counts, path_lengths = lookup.agg(
        F.collect_set("labels"), F.collect_set("path_length")
    ).first()

    url = to_valid_text(url_col)
    url_parts = {
        "host": url_host(url),
        "path": url_path(url),
        "canonical_url": canonical_url(url),
    }
    pages = pages.withColumns(url_parts)
    keys_col = unique_column_name(pages)
    pages = pages.withColumn(
        keys_col, _candidate_keys(sorted(label_counts), sorted(path_lengths))
    )
    match_col = unique_column_name(pages)
    pages = pages.withColumn(match_col, bloom_filter.might_contain(F.col(keys_col)))
    pages = pages.withColumn(
        keys_col, F.filter(keys_col, lambda _, i: F.col(match_col)[i])
    ).drop(match_col)

    unmatched = pages.filter(F.size(keys_col) == 0)
    candidates = pages.filter(F.size(keys_col) > 0)
    matches = _verify_candidates(
        candidates.select(F.col(keys_col).alias("keys")), lookup
    )
    joined = with_lookup_value(
        candidates, F.col(keys_col), matches, match_col
    ).unionByName(unmatched, allowMissingColumns=True)
    is_blocklisted = F.coalesce(F.col(match_col)["listed"], F.lit(False))
    verdict = F.coalesce(
        F.col(match_col)["rule"]["verdict"],
        F.when(is_blocklisted, BLOCK).otherwise(ALLOW),
    )
    result_columns = {
        "rule": F.col(match_col)["rule"]["name"],
        "listed": is_blocklisted,
        "verdict": verdict,
    }
    return joined.withColumns(result_columns).drop(keys_col, match_col)


def _rule_key(host: Column, path: Column) -> Column:
    """Build a rule's join key. Keys cannot collide: hosts never contain `#` and canonical URLs never start with it."""
    return F.concat(F.lit("#"), host, F.lit("#"), path)


def _build_lookup_table(rules: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Return distinct rules and blocklist URLs by key. The `rule` struct sorts by precedence and is null for URLs."""
    host = ascii_lower(to_valid_text("host"))
    path = to_valid_text("path")
    name = F.concat(host, path)
    rule = F.struct(
        F.length(name).alias("length"),
        F.length(host).alias("host_length"),
        "verdict",
        name.alias("name"),
    )
    rule_entries = rules.filter(
        (host != "") & F.col("verdict").isin(ALLOW, BLOCK)
    ).select(
        _rule_key(host, path).alias("key"),
        rule.alias("rule"),
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
    )
    blocklist_entries = blocklist.select(
        canonical_url(to_valid_text("url")).alias("key")
    ).dropna()
    return rule_entries.unionByName(
        blocklist_entries, allowMissingColumns=True
    ).distinct()


def _candidate_keys(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Build a URL's join keys: its canonical form and each (host suffix, path prefix) pair at lengths used by rules."""

    def build_host_keys(host: Column) -> Column:
        lengths = F.lit(path_lengths).cast("array<int>")
        return F.transform(
            lengths, lambda length: _rule_key(host, F.left("path", length))
        )

    host_suffixes = F.array(
        *[F.substring_index("host", ".", -count) for count in label_counts]
    ).cast("array<string>")
    rule_keys = F.flatten(F.transform(host_suffixes, build_host_keys))
    return F.array_compact(
        F.array_distinct(F.array_append(rule_keys, F.col("canonical_url")))
    )


def _verify_candidates(candidates: DataFrame, lookup: DataFrame) -> DataFrame:
    """Find the highest-precedence rule and exact blocklist membership for each distinct array of candidate `keys`.

    URLs under the same rule share an array, so even a rule for a whole top-level domain needs only a few lookups.
    """
    salted = SaltedTable(
        scratch.materialize(candidates.distinct()).withColumn("key", F.explode("keys")),
        ["key"],
    )
    num_partitions = max(
        task_count(lookup.sparkSession),
        scratch.in_memory_bytes(lookup) // HASH_TABLE_BYTES,
    )
    probe_df, build_df = (
        df.repartition(num_partitions, *salted.keys)
        for df in (salted.rows, salted.replicate(lookup))
    )
    match_result = F.struct(
        F.max("rule").alias("rule"), F.bool_or(F.col("rule").isNull()).alias("listed")
    )
    return (
        probe_df.join(build_df.hint("shuffle_hash"), salted.keys)
        .groupBy("keys")
        .agg(match_result)
        .toDF("key", "value")
    )
