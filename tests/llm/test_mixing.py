import math
from collections import Counter, defaultdict
from random import Random

import pytest

from tallyhouse.llm.mixing import MixSettings, mix, plan_mix, assign_cyclic_weights
from tallyhouse.operators.frames import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_edge_case_columns,
    split_words,
)

# Source -> (weight, document count), in code point order, which determines the cyclic weights.
# "A" and "é" are too small to reach their weighted share.
SOURCES = {
    "A": (5, 4),
    "Z": (2, 200),
    "a": (1, 500),
    "é": (5, 60),
    "😀": (2, 150),
    None: (1, 90),
}


def make_corpus() -> list[tuple]:
    rng = Random(1)
    sources = [source for source, (_, count) in SOURCES.items() for _ in range(count)]
    texts = ["w " * int(rng.lognormvariate(4, 1)) for _ in sources]
    rows = [
        (i, text, "en", source) for i, (text, source) in enumerate(zip(texts, sources))
    ]
    return (
        rows + [(None, text, None, "a") for text in EDGE_CASE_TEXTS] + [rows[300]] * 2
    )


def reference_source_targets(sizes: dict, weights: dict, budget: float) -> dict:
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        scale = (budget - sum(capped_targets.values())) / (
            sum(uncapped_weights.values()) or 1
        )
        newly_capped = {
            s: 3 * sizes[s]
            for s, weight in uncapped_weights.items()
            if weight * scale > 3 * sizes[s]
        }
        if not newly_capped:
            return capped_targets | {
                source: weight * scale for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


def group_by_source(plan) -> dict:
    groups = defaultdict(list)
    for row in plan:
        groups[row.source].append(row)
    return groups


@pytest.fixture(scope="module")
def plan(spark):
    docs_df = create_documents_df(spark, make_corpus())
    return plan_mix(docs_df, assign_cyclic_weights(docs_df, [5, 2, 1])).collect()


def test_caps_targets_at_3x_source_size_and_redistributes_excess(plan):
    sizes = Counter()
    for _, text, _, source in make_corpus():
        sizes[source] += len(split_words(text))
    targets = reference_source_targets(
        sizes, {s: w for s, (w, _) in SOURCES.items()}, sizes.total()
    )
    assert targets["A"] == 3 * sizes["A"] and targets["é"] == 3 * sizes["é"]
    assert len(plan) == len(make_corpus())
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )


def test_sampling_rates_meet_targets_with_one_exponential_tilt_per_source(plan):
    for rows in group_by_source(plan).values():
        assert sum(row.rate * row.size for row in rows) == pytest.approx(rows[0].target)
        tilts = [
            math.log(row.rate) / row.size for row in rows if row.size and row.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_rounding_error_is_at_most_half_the_largest_document(plan):
    for rows in group_by_source(plan).values():
        sampled_size = sum(row.copies * row.size for row in rows)
        assert abs(sampled_size - rows[0].target) <= max(row.size for row in rows) / 2
        assert sampled_size == pytest.approx(rows[0].target, rel=0.005)
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
            for row in rows
        )
    assert {row.copies for row in plan if not row.size} == {1}


def test_mix_matches_plan_regardless_of_partitioning_and_extra_columns(spark, plan):
    docs_df = with_edge_case_columns(
        create_documents_df(spark, make_corpus()[::-1]), "size", "copies"
    ).repartition(3)
    mixed_df = mix(docs_df, assign_cyclic_weights(docs_df, [5, 2, 1]))
    assert mixed_df.columns == docs_df.columns
    rows = mixed_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row.doc_id for row in plan for _ in range(row.copies)
    )
    assert {(row.size, row.copies) for row in rows} == {("size", "copies")}


def test_zero_length_power_gives_uniform_rate_and_unweighted_sources_are_dropped(spark):
    weights_df = create_local_df(
        spark, [("a", 1.0), ("Z", 0.0), ("gone", 9.0)], "source string, weight double"
    )
    settings = MixSettings(budget=0.25, length_power=0)
    groups = group_by_source(
        plan_mix(
            create_documents_df(spark, make_corpus()), weights_df, settings
        ).collect()
    )
    rows = [row for row in groups.pop("a") if row.size]
    assert [r.rate for r in rows] == pytest.approx(
        [r.target / r.source_size for r in rows]
    )
    assert {(row.target, row.copies) for rows in groups.values() for row in rows} == {
        (0, 0)
    }
