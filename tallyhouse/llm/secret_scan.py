"""Detect credentials in text using known patterns and randomness tests.

Every long token goes through a suite of randomness tests for its inferred encoding. Its p-value is
the probability that a structured token of the same length would look at least as random. A corpus
has so many long words that some pass by chance, so the Benjamini-Hochberg procedure sets the
cutoffs. It runs over the whole corpus, separately for each encoding and power-of-two length bucket,
so that large numbers of short words neither dominate the findings nor mask long keys.

Null text is treated as empty. Each row is scanned and reported separately, including duplicates.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    get,
    greatest,
    inline,
    lit,
    regexp_extract,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from tallyhouse.llm import randomness
from tallyhouse.llm.expressions import let
from tallyhouse.llm.spans import locate_all, redact_spans
from tallyhouse.operators.ordered import scan_in_order
from tallyhouse.sources.scratch import materialize, scratch_scope

# Known credential patterns. Spans with the same start offset are listed in this order.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    r"([A-Za-z0-9+/_.=-]+)",
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
}
MIN_ASSIGNED_LENGTH = 6
RANDOM_KIND = "random"
TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"

# About one in 10,000 random tokens exceeds this chi-squared statistic.
MAX_CHI_SQUARED = 25.0


@dataclass(frozen=True)
class SecretSettings:
    """Settings for secret detection. Tokens of at least `min_length` characters are tested.

    `structure` is the minimum chi-squared statistic per character expected of a non-secret token.
    """

    min_length: int = 16
    false_discovery_rate: float = 0.05
    structure: float = 0.8

    def __post_init__(self):
        if self.min_length < 2 or not 0 < self.false_discovery_rate < 1:
            raise ValueError("expected min_length >= 2 and a rate between 0 and 1")


def find_secrets(
    docs: DataFrame, settings: SecretSettings = SecretSettings()
) -> DataFrame:
    """Return each row's `doc_id` and secret `spans`, sorted by start offset.

    Spans detected by the randomness tests have kind `random`. They are omitted when contained in a
    match of a known pattern.
    """
    known = _match_known_patterns().alias("known")
    scored = _score_tokens(settings).alias("tested")
    scanned = materialize(docs.select("doc_id", known, scored))
    cutoffs = _compute_fdr_cutoffs(
        scanned.select(inline("tested")), settings.false_discovery_rate
    )
    return scanned.select(
        "doc_id", _combine_spans(col("known"), col("tested"), cutoffs).alias("spans")
    )


def redact_secrets(
    docs: DataFrame, settings: SecretSettings = SecretSettings()
) -> DataFrame:
    """Replace each secret in `docs` with `[kind]`. Text is scanned twice but never shuffled."""
    scored = _score_tokens(settings)
    cutoffs = _compute_fdr_cutoffs(
        docs.select(inline(scored)), settings.false_discovery_rate
    )
    return docs.withColumn(
        "text",
        redact_spans(
            col("text"), _combine_spans(_match_known_patterns(), scored, cutoffs)
        ),
    )


def _text() -> Column:
    return coalesce("text", lit(""))


def _to_sortable_spans(matches: Column, kind: str) -> Column:
    """Convert matches to span structs that sort by start offset, then by kind."""
    rank = lit([*PATTERNS, RANDOM_KIND].index(kind)).alias("rank")
    name = lit(kind).alias("kind")
    return transform(
        matches,
        lambda m: struct(m["start"].alias("start"), rank, m["end"].alias("end"), name),
    )


def _match_known_patterns() -> Column:
    matches_by_kind = {
        kind: locate_all(_text(), pattern) for kind, pattern in PATTERNS.items()
    }

    def meets_min_length(match: Column) -> Column:
        assigned_value = regexp_extract(match["value"], PATTERNS["assign"], 2)
        return F.length(assigned_value) >= MIN_ASSIGNED_LENGTH

    matches_by_kind["assign"] = F.filter(matches_by_kind["assign"], meets_min_length)
    return concat(
        *(
            _to_sortable_spans(matches, kind)
            for kind, matches in matches_by_kind.items()
        )
    )


def _score_tokens(settings: SecretSettings) -> Column:
    """Return each long token's offsets, multiple-testing `family` and `p_value`."""

    def score(match: Column, encoding: Column) -> Column:
        length = match["end"] - match["start"]

        def compute_p_value(chi_squared: Column) -> Column:
            probability = randomness.structured_p_value(
                chi_squared, length, settings.structure
            )
            return when(chi_squared <= MAX_CHI_SQUARED, probability).otherwise(1.0)

        p_value = let(
            randomness.chi_squared_statistic(
                randomness.run_randomness_tests(match["value"], encoding)
            ),
            compute_p_value,
        )
        return struct(
            match["start"].alias("start"),
            match["end"].alias("end"),
            concat_ws("/", encoding, F.length(F.bin(length))).alias("family"),
            p_value.alias("p_value"),
        )

    pattern = f"(?<!{TOKEN_CHAR_PATTERN}){TOKEN_CHAR_PATTERN}{{{settings.min_length},}}"
    return transform(
        locate_all(_text(), pattern),
        lambda match: let(
            randomness.detect_encoding(match["value"]), lambda e: score(match, e)
        ),
    )


@scratch_scope()
def _compute_fdr_cutoffs(tokens: DataFrame, rate: float) -> dict[str, float]:
    """Return each family's Benjamini-Hochberg cutoff: the largest p-value <= `rate` * rank / size.

    P-values are ranked unrounded because the cutoff shrinks as secrets get rarer. Values above
    `rate` cannot pass, so they share one bucket. There are at most a few hundred families.
    """
    p_value = col("p_value")
    bucket = when(p_value <= rate, p_value).otherwise(1.0).alias("p_value")
    counts = materialize(tokens.groupBy("family", bucket).agg(count("*").alias("n")))
    family_sizes = counts.groupBy("family").agg(F.sum("n").alias("size"))
    ranked = scan_in_order(
        counts, ["p_value"], group_by=["family"], sums={"rank": col("n")}
    )
    significant = ranked.join(broadcast(family_sizes), "family").filter(
        p_value <= rate * col("rank") / col("size")
    )
    return dict(significant.groupBy("family").agg(F.max(p_value)).collect())


def _combine_spans(known: Column, scored: Column, cutoffs: dict[str, float]) -> Column:
    map_args = (lit(item) for pair in cutoffs.items() for item in pair)
    cutoff_by_family = create_map(*map_args).cast("map<string, double>")
    significant = F.filter(
        scored, lambda t: t["p_value"] <= try_element_at(cutoff_by_family, t["family"])
    )

    def deduplicate(spans: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            prev_ends = (
                get(spans, index - lag)["end"] for lag in range(1, len(PATTERNS) + 1)
            )
            return (span["kind"] != RANDOM_KIND) | (
                span["end"] > greatest(lit(0), *prev_ends)
            )

        return F.filter(spans, should_keep)

    ordered = let(
        sort_array(concat(known, _to_sortable_spans(significant, RANDOM_KIND))),
        deduplicate,
    )
    fields = ("kind", "start", "end")
    return transform(
        ordered, lambda span: struct(*(span[name].alias(name) for name in fields))
    )
