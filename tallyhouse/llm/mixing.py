"""Mix sources to target weights by entropy balancing (Hainmueller, Political Analysis 2012).

Every document has a baseline sampling rate of one copy. Subject to the `max_copies` cap and each
source's target word count, the rates that minimize relative entropy to this baseline are
exponentially tilted:

    rate = min(max_copies, exp(tilt * size ** length_power))

`tilt` is the source's Lagrange multiplier in the convex dual. Sources are disjoint, so the dual
decomposes by source, and documents of equal size share a rate. The corpus is therefore aggregated
into a size histogram per source, on which the executors run Newton's method. Rates are then rounded
to integer copy counts by Pareto order sampling (Rosen 1997). Sampling stops just short of the
source's target, and the document that best fills the gap is added. A source therefore misses its
target by at most half a document, and usually by far less.

The fitted parameters are one row per source, and a document's copy count depends only on that row
and its own id and size. Text is not shuffled unless there are too many sources to broadcast.

A null source is treated as its own group. Text that is null or has no words has size 0 and gets one
copy. Rows with the same id, source and size get the same copy count and are rounded as one document.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    row_number,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from tallyhouse.llm.documents import pack_rows, unpack_rows
from tallyhouse.llm.expressions import let, uniform, word_count
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import scan_in_order
from tallyhouse.sources.scratch import checkpoint_iteration, materialize, release

MAX_NEWTON_STEPS = 100
# Below this value, exp() underflows to zero in double precision.
ZERO_COPIES_TILT = -750.0


@dataclass(frozen=True)
class MixSettings:
    """Settings for source mixing. `budget` is the output size as a multiple of the corpus size.

    A `length_power` of 1 weights documents equally in the entropy, so the mix changes as few
    documents as possible, longest first. A value of 0 weights words equally, so all documents in a
    source share one rate. `tolerance` is the relative error per target at which Newton's method stops.
    """

    budget: float = 1.0
    max_copies: int = 3
    length_power: float = 1.0
    tolerance: float = 1e-9
    seed: int = 0

    def __post_init__(self):
        if self.budget < 0 or self.max_copies < 1 or not 0 <= self.length_power <= 1:
            raise ValueError(
                "expected budget >= 0, max_copies >= 1 and length_power from 0 to 1"
            )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `pattern` in code point order, nulls last."""
    pattern_index = (
        row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    ) % len(pattern)
    weight = lit([float(weight) for weight in pattern])[pattern_index]
    return docs.select("source").distinct().withColumn("weight", weight)


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return `doc_id`, `source`, `size`, `source_size`, `target`, `rate` and `copies` for each row.

    `weights` has the columns `source` and `weight`. Sources without a positive weight get a target
    of 0. Each target is capped at `max_copies` times the source's size, and the excess is
    redistributed among the other sources.
    """
    sizes_df = materialize(docs.select(*_doc_size_columns()))
    plan_df = _with_copies(
        sizes_df, _fit_sampling_params(sizes_df, weights, settings), settings
    )
    return plan_df.select(
        "doc_id", "source", "size", "source_size", "target", "rate", "copies"
    )


def mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Resample `docs`, repeating each row according to its copy count from `plan_mix`."""
    sizes_df = materialize(docs.select(*_doc_size_columns()))
    params_df = _fit_sampling_params(sizes_df, weights, settings)
    release(sizes_df)
    plan_df = _with_copies(pack_rows(docs, *_doc_size_columns()), params_df, settings)
    return unpack_rows(
        plan_df.select("row", explode(array_repeat(lit(0), col("copies"))))
    )


def _doc_size_columns() -> list[Column]:
    return [col("doc_id"), col("source"), word_count(col("text")).alias("size")]


def _join_on_source(
    df: DataFrame, sources_df: DataFrame, how: str = "inner"
) -> DataFrame:
    return lookup_join(df, sources_df, ["source"], how, nulls_match=True)


def _fit_sampling_params(
    sizes_df: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's size, target, `tilt` and priority cutoffs for rounding up."""
    # Histograms stay small: a source with n words has fewer than sqrt(2n) distinct sizes.
    histograms_df = materialize(
        sizes_df.groupBy("source", "size")
        .agg(F.sum("size").alias("words"))
        .groupBy("source")
        .agg(
            F.sum("words").alias("source_size"),
            sort_array(collect_list(struct("size", "words"))).alias("histogram"),
        )
    )
    targets_df = _join_on_source(
        histograms_df, _allocate_budget(histograms_df, weights, settings)
    )
    tilts_df = checkpoint_iteration(
        histograms_df,
        targets_df.withColumn("tilt", _solve_dual(settings)).drop("histogram"),
    )
    return checkpoint_iteration(
        tilts_df,
        _join_on_source(
            tilts_df, _compute_priority_cutoffs(sizes_df, tilts_df, settings), "left"
        ),
    )


def _allocate_budget(
    sources_df: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess from capped sources (water-filling).

    Sources saturate in order of capacity per unit weight. Each prefix assumed to be saturated gives
    a candidate level (words per unit weight) for the remaining sources, and the highest level is
    the solution. The unpartitioned windows process only one row per source.
    """
    positive_weights_df = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    capacity = col("source_size") * settings.max_copies
    weight = col("weight").cast("double")
    window = Window.orderBy(asc_nulls_last(capacity / weight), "source")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    budget = F.sum("source_size").over(full_window) * float(settings.budget)
    remaining_words = budget - F.sum(capacity).over(running_window)
    remaining_weight = F.sum(weight).over(full_window) - F.sum(weight).over(
        running_window
    )
    levels_df = _join_on_source(
        sources_df.select("source", "source_size"), positive_weights_df, "left"
    ).withColumn("level", (remaining_words + capacity) / (remaining_weight + weight))
    allocation = coalesce(weight * F.max("level").over(full_window), lit(0.0))
    return levels_df.select("source", least(capacity, allocation).alias("target"))


def _length_weight(size: Column, settings: MixSettings) -> Column:
    return when(size > 0, F.pow(size, settings.length_power)).otherwise(0.0)


def _sampling_rate(tilt: Column, size: Column, settings: MixSettings) -> Column:
    return least(
        exp(tilt * _length_weight(size, settings)), lit(float(settings.max_copies))
    )


def _solve_dual(settings: MixSettings) -> Column:
    """Solve for the tilt at which a source's `histogram` yields its `target`, by Newton's method.

    The cap on copies makes the gradient non-smooth, so the solver falls back to bisection whenever
    a Newton step would leave the interval that brackets the solution.
    """
    target = col("target")
    max_copies_tilt = math.log(settings.max_copies + 1)

    def make_state(tilt: Column, low: Column, high: Column) -> Column:
        return struct(tilt.alias("tilt"), low.alias("low"), high.alias("high"))

    def compute_derivatives(tilt: Column) -> Column:
        def accumulate(acc: Column, bucket: Column) -> Column:
            rate = _sampling_rate(tilt, bucket["size"], settings)
            length_weight = _length_weight(bucket["size"], settings)
            rate_derivative = when(
                rate < settings.max_copies, rate * length_weight
            ).otherwise(0.0)
            return array(
                acc[0] + bucket["words"] * rate,
                acc[1] + bucket["words"] * rate_derivative,
            )

        return aggregate("histogram", array(-target, lit(0.0)), accumulate)

    def update_state(state: Column, gradient: Column, hessian: Column) -> Column:
        tilt = state["tilt"]
        abs_tolerance = target * settings.tolerance
        low = when(gradient <= abs_tolerance, tilt).otherwise(state["low"])
        high = when(gradient >= -abs_tolerance, tilt).otherwise(state["high"])
        newton_tilt = tilt - try_divide(gradient, hessian)
        in_bracket = (low < newton_tilt) & (newton_tilt < high)
        return make_state(
            when(in_bracket, newton_tilt).otherwise((low + high) / 2), low, high
        )

    def iterate(state: Column, _: Column) -> Column:
        next_state = let(
            compute_derivatives(state["tilt"]),
            lambda derivs: update_state(state, derivs[0], derivs[1]),
        )
        return when(state["low"] < state["high"], next_state).otherwise(state)

    initial_state = make_state(lit(0.0), lit(ZERO_COPIES_TILT), lit(max_copies_tilt))
    solved_tilt = aggregate(
        sequence(lit(1), lit(MAX_NEWTON_STEPS)), initial_state, iterate
    )["tilt"]
    is_saturated = target >= col("source_size") * settings.max_copies
    return (
        when(is_saturated, max_copies_tilt)
        .when(target == 0, ZERO_COPIES_TILT)
        .otherwise(solved_tilt)
    )


def _with_priority(
    df: DataFrame, params_df: DataFrame, settings: MixSettings
) -> DataFrame:
    """Add `rate`, its floor `whole`, and a `priority` for rounding up.

    Rows with the lowest priority values are rounded up first. A null priority is never rounded up.
    """
    rate = _sampling_rate(col("tilt"), col("size"), settings)
    fraction = rate - floor(rate)
    draw = uniform(settings.seed, "doc_id", "size")
    priority = log(draw / (1 - draw)) - log(fraction / (1 - fraction))
    new_columns = {"rate": rate, "whole": floor(rate).cast("int"), "priority": priority}
    return _join_on_source(df, params_df).withColumns(new_columns)


def _compute_priority_cutoffs(
    sizes_df: DataFrame, tilts_df: DataFrame, settings: MixSettings
) -> DataFrame:
    """Find each source's last priority within its target and the `filler` that best closes the gap."""
    rates_df = _with_priority(sizes_df, tilts_df, settings)
    shortfall_df = rates_df.groupBy("source").agg(
        (F.max("target") - F.sum(col("whole") * col("size"))).alias("lacking")
    )
    candidates_df = (
        rates_df.filter(isnotnull("priority"))
        .groupBy("source", "priority")
        .agg(F.sum("size").alias("words"))
    )
    cumulative_df = scan_in_order(
        candidates_df, ["priority"], group_by=["source"], sums={"added": col("words")}
    )
    gap, priority = col("gap"), col("priority")
    within_target = col("added") <= col("lacking")
    by_source = _join_on_source(cumulative_df, shortfall_df).groupBy("source")
    cutoffs_df = materialize(
        by_source.agg(
            F.max(when(within_target, priority)).alias("cutoff"),
            F.min(
                col("lacking") - when(within_target, col("added")).otherwise(0)
            ).alias("gap"),
        )
    )
    abs_error = F.abs(gap - col("words"))
    is_filler_candidate = (abs_error < gap) & (
        isnull("cutoff") | (priority > col("cutoff"))
    )
    filler_priority = F.min(when(is_filler_candidate, struct(abs_error, priority)))[
        "priority"
    ]
    return (
        _join_on_source(cumulative_df, cutoffs_df)
        .groupBy("source", "cutoff")
        .agg(filler_priority.alias("filler"))
    )


def _with_copies(
    df: DataFrame, params_df: DataFrame, settings: MixSettings
) -> DataFrame:
    extra_copy = when(expr("priority <= cutoff OR priority = filler"), 1).otherwise(0)
    return _with_priority(df, params_df, settings).withColumn(
        "copies", col("whole") + extra_copy
    )
