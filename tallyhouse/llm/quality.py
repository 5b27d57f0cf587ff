"""Filter out documents whose text statistics are outliers for their language and source.

Two base rules reject very short or repetitive texts. Each remaining text is represented by a
feature vector of transformed statistics. Location and covariance are estimated per language and
source by minimum covariance determinant (MCD), which is robust to the outliers themselves. A
document is rejected if its Mahalanobis distance exceeds a threshold.

Null text has no words and so fails the base rules. A null language or source is a valid grouping
value. Rows are not deduplicated: each one is counted and scored individually.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from tallyhouse.llm.documents import pack_rows, unpack_rows
from tallyhouse.llm.robust_covariance import (
    McdSettings,
    chi_squared_quantile,
    fit_groups,
    squared_distance,
)
from tallyhouse.llm.text_statistics import COUNTS, text_statistics
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize, release

# Maps each feature expression to its scale, the size of a negligible difference. The arcsine square
# root transform stabilizes the sampling variance of a proportion, and Anscombe's 3/8 correction
# extends that to short texts where a common feature has a zero count by chance.
STATISTICS = {
    "ln(greatest(word_chars / n_words, 1))": 0.04,
    "asin(sqrt((n_short_words + 3 / 8) / (n_words + 3 / 4)))": 0.03,
    "asin(sqrt(n_symbols / greatest(word_chars, 1)))": 0.03,
    "asin(sqrt((n_marks + 3 / 8) / (word_chars + 3 / 4)))": 0.03,
    "asin(sqrt(n_capitals / greatest(word_chars, 1)))": 0.05,
    "asin(sqrt(n_digits / greatest(word_chars, 1)))": 0.1,
    "asin(sqrt(n_dup_lines / n_lines))": 0.2,
}


@dataclass(frozen=True)
class QualitySettings:
    """Quality filter settings. `false_alarm_rate` is the outlier rate expected on Gaussian data."""

    min_words: int = 10
    max_repeat_percent: int = 20
    false_alarm_rate: float = 1e-5
    half_precision_words: int = 50
    mcd: McdSettings = McdSettings()


def assess_quality(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return each row's `doc_id`, text statistics, `base_failed`, `distance` and `kept`.

    Texts that fail the base rules have a null distance and are excluded from the estimates.
    """
    stats = materialize(
        _with_text_statistics(docs.select("doc_id", _group_key(), "text"))
    )
    scored = _score_documents(stats, _fit_group_estimates(stats, settings), settings)
    return scored.select("doc_id", *COUNTS, "base_failed", "distance", "kept")


def drop_low_quality(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Keep rows that pass `assess_quality`, computing statistics twice to avoid shuffling text."""
    stats = materialize(_with_text_statistics(docs.select(_group_key(), "text")))
    estimates = _fit_group_estimates(stats, settings)
    release(stats)
    scored = _score_documents(
        _with_text_statistics(pack_rows(docs, _group_key(), "text")),
        estimates,
        settings,
    )
    return unpack_rows(scored.filter("kept"))


def _group_key() -> Column:
    return struct("lang", "source").alias("group")


def _with_text_statistics(texts: DataFrame) -> DataFrame:
    stats = texts.withColumn("counts", text_statistics("text"))
    return stats.select("*", "counts.*").drop("text", "counts")


def _with_features(stats: DataFrame, settings: QualitySettings) -> DataFrame:
    n_words = col("n_words")
    too_short = n_words < max(settings.min_words, 1)
    base_failed = too_short | (
        100 * col("n_repeat_words") > settings.max_repeat_percent * n_words
    )
    vector = array(
        *(expr(statistic) / scale for statistic, scale in STATISTICS.items())
    )
    precision = try_divide(n_words, n_words + settings.half_precision_words)
    return stats.withColumns(
        {
            "base_failed": base_failed,
            "vector": when(~base_failed, vector),
            "precision": precision,
        }
    )


def _fit_group_estimates(stats: DataFrame, settings: QualitySettings) -> DataFrame:
    valid_rows = _with_features(stats, settings).filter(~col("base_failed"))
    vectors = materialize(valid_rows.select("group", "vector", "precision"))
    estimates = fit_groups(vectors, len(STATISTICS), settings.mcd)
    release(vectors)
    return estimates


def _score_documents(
    stats: DataFrame, estimates: DataFrame, settings: QualitySettings
) -> DataFrame:
    threshold = (
        chi_squared_quantile(1 - settings.false_alarm_rate, len(STATISTICS)) ** 0.5
    )
    joined = lookup_join(_with_features(stats, settings), estimates, ["group"], "left")
    scored = joined.withColumn("distance", sqrt(squared_distance(len(STATISTICS))))
    return scored.withColumn("kept", coalesce(col("distance") <= threshold, lit(False)))
