"""Allow or block URLs using an arbitrarily large list of host and path rules.

A rule matches its host and all subdomains when the URL's path starts with the rule's path. To
express this as an equi-join, each URL is expanded into candidate lookup keys: every host suffix
paired with every path prefix. These are joined to the rules on a short prefix of their SHA-256
digests, and matches are verified against the full digests.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    explode,
    inline,
    left,
    length,
    lit,
    raise_error,
    regexp_extract,
    sha2,
    split,
    startswith,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from tallyhouse.llm.documents import pack_rows, unpack_rows
from tallyhouse.llm.expressions import ascii_lower
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small collection of (verdict, host, path) rules."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    typed = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(1, numPartitions=1).select(inline(typed))


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` columns to `pages` based on each row's `url`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased.
    The path follows it up to `?` or `#`. Both are empty if the URL is null or has no `://`.

    `rules` has the columns `verdict`, `host` and `path`. The longest matching rule takes
    precedence; ties go to the longer host, then to block rules. If no rule matches, `rule` is null
    and the verdict is `default`. A rule with a null path matches every path, and rules missing a
    host or verdict are ignored.
    """
    if default not in (ALLOW, BLOCK) or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            "expected a default of allow or block, and prefix_bytes from 1 to 7"
        )
    rules = _normalize_rules(rules)
    # Only distinct depths and lengths reach the driver, regardless of the number of rules.
    depths, lengths = rules.agg(
        collect_set(F.size(split("host", r"\."))), collect_set(length("path"))
    ).first()

    url = coalesce("url", lit(""))
    host = ascii_lower(regexp_extract(url, HOST_AND_PATH, 1))
    path = regexp_extract(url, HOST_AND_PATH, 2)
    # Truncate to the maximum rule depth and length so equivalent URLs are evaluated only once.
    parsed = pack_rows(pages, host.alias("host"), path.alias("path")).withColumns(
        {
            "host_tail": substring_index("host", ".", -max(depths, default=0)),
            "path_head": substring("path", 1, max(lengths, default=0)),
        }
    )
    join_keys = ["host_tail", "path_head"]
    candidates = _expand_lookup_keys(
        parsed.select(join_keys).distinct(), depths, lengths
    )
    hashed_rules = rules.select(
        _digest("host", "path").alias("rule_digest"), _precedence().alias("best")
    )
    matches = lookup_join(
        candidates.withColumn("prefix", _prefix("digest", prefix_bytes)),
        hashed_rules.withColumn("prefix", _prefix("rule_digest", prefix_bytes)),
        ["prefix"],
    ).filter(startswith("digest", "rule_digest"))
    best_matches = materialize(
        matches.groupBy(join_keys).agg(F.max("best").alias("best"))
    )
    return unpack_rows(
        lookup_join(parsed, best_matches, join_keys, "left"),
        host=col("host"),
        path=col("path"),
        rule=col("best.rule"),
        verdict=coalesce("best.verdict", lit(default)),
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    verdict = col("verdict")
    verdict_error = raise_error(
        concat(lit("a rule must allow or block, not "), verdict)
    )
    complete_rules = rules.filter((col("host") != "") & verdict.isNotNull())
    return complete_rules.select(
        when(verdict.isin(ALLOW, BLOCK), verdict)
        .otherwise(verdict_error)
        .alias("verdict"),
        ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
    ).distinct()


def _expand_lookup_keys(
    urls: DataFrame, depths: list[int], lengths: list[int]
) -> DataFrame:
    """Explode each URL into a `digest` per host suffix and path prefix of a size used by a rule."""
    labels = split("host_tail", r"\.")
    path = col("path_head")
    host_depths = F.filter(
        lit(depths).cast("array<int>"), lambda depth: depth <= F.size(labels)
    )
    path_lengths = F.filter(
        lit(lengths).cast("array<int>"), lambda size: size <= length(path)
    )
    suffixes = transform(host_depths, lambda n: array_join(F.slice(labels, -n, n), "."))
    prefixes = transform(path_lengths, lambda size: left(path, size))
    return (
        urls.withColumn("host", explode(suffixes))
        .withColumn("path", explode(prefixes))
        .select(*urls.columns, _digest("host", "path").alias("digest"))
    )


def _digest(host: str, path: str) -> Column:
    """Return the SHA-256 digest of a host and path.

    Digests have a fixed length, so `startswith` is equivalent to equality. They are compared that
    way because Spark would add an equality predicate to the join key.
    """
    return sha2(concat_ws("?", host, path), 256)


def _prefix(digest: str, n_bytes: int) -> Column:
    return conv(substring(digest, 1, 2 * n_bytes), 16, 10).cast("bigint")


def _precedence() -> Column:
    """Return a sortable struct whose maximum is the rule with the highest precedence."""
    rule = concat("host", "path")
    return struct(
        length(rule).alias("length"),
        length("host").alias("host_length"),
        (col("verdict") == BLOCK).alias("blocks"),
        rule.alias("rule"),
        "verdict",
    )
