"""URL filtering with host and path allow/block rules, using only the DataFrame API.

Each URL is expanded into combinations of host suffixes and path prefixes, limited to the lengths
used by the rules. These candidates are prefiltered by a semi join on four-byte prefixes of the rule
digests, which stay compact even for millions of rules. The few remaining candidates are verified
against the full digest.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.frames import lower_ascii, text_or_empty, join_results
from meterhouse.operators.joins import broadcast_if_few
from meterhouse.sources.scratch import stored, working_tables

ACTIONS = ("allow", "block")
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
HASH_PREFIX_BYTES = 4

# Delimits host and path in join keys and digests; safe because neither can contain it.
SEPARATOR = "?"


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    url_col: str = "url",
    prefix_bytes: int = HASH_PREFIX_BYTES,
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path
    continues to ``?`` or ``#``. Both are empty for null URLs and URLs without ``://``.

    ``rules`` has columns ``host``, ``path`` and ``action`` (allow or block). A rule matches its
    host and all subdomains when its path is a prefix of the URL's path. The longest rule takes
    precedence, then the longer host, then block. If no rule matches, ``rule`` is null and the
    verdict is ``default``. A null rule path is treated as empty, and rules with a null host or
    action are ignored. Any other action raises ``ValueError``.
    """
    url = text_or_empty(url_col)
    host, path = (F.regexp_extract(url, HOST_AND_PATH, group) for group in (1, 2))
    parsed = pages.withColumns({"host": lower_ascii(host), "path": path})

    with working_tables(pages.sparkSession) as store:
        index = store(_rule_index(rules))
        rule_count, label_counts, path_lengths, invalid_action = index.agg(
            F.count("*"),
            F.collect_set("labels"),
            F.collect_set("path_length"),
            F.max(
                F.when(~F.col("ruling.verdict").isin(*ACTIONS), F.col("ruling.verdict"))
            ),
        ).first()
        if invalid_action is not None or default not in ACTIONS:
            raise ValueError(
                f"actions must be one of {ACTIONS}, not {invalid_action or default!r}"
            )

        # Deduplicate on the URL parts that rules can match, so each key is evaluated once.
        host_suffix = F.substring_index("host", ".", -max(label_counts, default=1))
        path_prefix = F.substring("path", 1, max(path_lengths, default=0))
        key = F.concat_ws(SEPARATOR, host_suffix, path_prefix)
        urls = (
            parsed.select(key, host_suffix, path_prefix)
            .toDF("key", "host", "path")
            .distinct()
        )

        hash_prefix = F.substring("digest", 1, prefix_bytes).alias("prefix")
        rule_prefixes = broadcast_if_few(index.select(hash_prefix), rule_count)
        candidates = _url_lookup_digests(urls, label_counts, path_lengths).select(
            "*", hash_prefix
        )
        matches = candidates.join(rule_prefixes, "prefix", "left_semi").join(
            index, "digest"
        )
        best_matches = matches.groupBy("key").agg(F.max("ruling").alias("ruling"))
        verdicts = stored(best_matches.select("key", "ruling.rule", "ruling.verdict"))

    joined = join_results(parsed, key, verdicts)
    return joined.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def _digest(host: Column, path: Column) -> Column:
    return F.unhex(F.sha2(F.concat_ws(SEPARATOR, host, path), 256)).alias("digest")


def _label_count(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def _rule_index(rules: DataFrame) -> DataFrame:
    """Return each rule's digest, label count, path length and ``ruling`` (sorts by precedence)."""
    host = lower_ascii(F.col("host"))
    path = text_or_empty("path")
    rule = F.concat(host, path)
    precedence = F.struct(
        F.length(rule).alias("length"),
        F.length(host).alias("host_length"),
        F.col("action").alias("verdict"),
        rule.alias("rule"),
    )
    return rules.filter("host IS NOT NULL AND action IS NOT NULL").select(
        _digest(host, path),
        _label_count(host).alias("labels"),
        F.length(path).alias("path_length"),
        precedence.alias("ruling"),
    )


def _url_lookup_digests(
    urls: DataFrame, label_counts: Sequence[int], path_lengths: Sequence[int]
) -> DataFrame:
    """Return a ``digest`` for each URL's (host suffix, path prefix) pairs of the given lengths."""

    def explode_sizes(sizes: Sequence[int], max_size: Column) -> Column:
        size_array = F.lit(list(sizes)).cast("array<int>")
        return F.explode(F.filter(size_array, lambda size: size <= max_size))

    expanded = urls.withColumn(
        "labels", explode_sizes(label_counts, _label_count(F.col("host")))
    )
    expanded = expanded.withColumn(
        "length", explode_sizes(path_lengths, F.length("path"))
    )
    suffix = F.expr("substring_index(host, '.', -labels)")
    prefix = F.expr("left(path, length)")
    return expanded.select("key", _digest(suffix, prefix))
