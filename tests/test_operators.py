"""Test the generic operators against brute-force implementations on multi-partition data."""

import math
import random
import statistics
from collections import Counter
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, upper

from tallyhouse.ledger import ORDER_CHANGES
from tallyhouse.operators import frames, ordered
from tallyhouse.operators.changes import build_scd2_history
from tallyhouse.operators.clipping import sigma_clip
from tallyhouse.operators.components import (
    connected_components,
    build_edges_by_shared_value,
)
from tallyhouse.operators.frames import create_local_df
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.keyset import MAX_RANGES, KeySet
from tallyhouse.operators.metrics import MetricView
from tallyhouse.operators.ordered import add_row_numbers, scan_in_order
from tallyhouse.operators.profiling import compute_exact_quantiles
from tallyhouse.operators.ranking import top_k_with_total
from tallyhouse.operators.sampling import monetary_unit_sample
from tests.comparing import assert_same_rows, rows_of
from tests.ledgers import make_change, create_df, make_order

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.mark.parametrize(
    ("how", "nulls_match", "expected"),
    [
        ("inner", False, [(1, "one"), (1, "one")]),
        ("left", False, [(None, None), (1, "one"), (1, "one"), (2, None)]),
        ("left", True, [(None, "none"), (1, "one"), (1, "one"), (2, None)]),
        ("semi", False, [(1,), (1,)]),
        ("anti", False, [(None,), (2,)]),
        ("anti", True, [(2,)]),
    ],
)
def test_lookup_join(spark, how, nulls_match, expected):
    df = create_local_df(spark, zip([1, 1, 2, None]), "key int")
    lookup_df = create_local_df(
        spark, [(1, "one"), (None, "none")], "id int, name string"
    )
    assert (
        rows_of(lookup_join(df, lookup_df, {"key": "id"}, how, nulls_match=nulls_match))
        == expected
    )


@pytest.mark.parametrize(
    ("keys", "picked"), [([7, 2, 2, None], [2, 7]), ([None], []), ([], [])]
)
def test_key_set_selects_only_matching_rows(spark, keys, picked):
    key_set = KeySet(create_local_df(spark, zip(keys), "key bigint"))
    assert rows_of(key_set.pick(spark.range(10), "id")) == list(zip(picked))


def test_key_set_ranges_exclude_large_gaps(spark):
    keys = [-(2**63), *range(0, 3000, 3), *range(90_000, 93_000), 2**63 - 1]
    key_set = KeySet(create_local_df(spark, zip(keys), "key bigint"))
    assert len(key_set.ranges) <= MAX_RANGES
    assert (
        sum(end - start for start, end in key_set.ranges if start >= 0 and end < 10**6)
        < 6000
    )
    assert not any(start <= 50_000 <= end for start, end in key_set.ranges)
    candidates_df = create_local_df(spark, zip([*keys, 1, 50_000]), "id bigint")
    assert rows_of(key_set.pick(candidates_df, "id")) == list(zip(keys))


def test_filter_unique_key_rows_drops_duplicate_and_null_keys(spark):
    rows = [(1, "a"), (1, "a"), (2, "a"), (2, "b"), (3, None), (4, "d"), (None, "e")]
    unique_df = frames.filter_unique_key_rows(
        create_local_df(spark, rows, "key int, note string"), "key"
    )
    assert rows_of(unique_df) == [(3, None), (4, "d")]


def test_expand_duplicates_reverses_deduplication(spark, monkeypatch):
    monkeypatch.setattr(frames, "COPIES_PER_TASK", 4)
    df = create_local_df(spark, zip(["a"] * 13 + [None] * 4 + ["b"]), "value string")
    assert rows_of(
        frames.expand_duplicates(frames.deduplicate_with_counts(df, "value"))
    ) == rows_of(df)


@pytest.mark.parametrize("small_groups", [False, True])
def test_ordered_scan_computes_running_sum_lag_and_lead_across_partitions(
    spark, small_groups
):
    rng = random.Random(0)
    groups = ["hot"] * 12 + [None] * 4 + list("abxy")
    rows = [
        (rng.choice(groups), step, rng.choice([None, -3, 1, 7])) for step in range(600)
    ]
    expected = []
    for group in set(groups):
        group_rows = [row for row in rows if row[0] == group]
        values = [value for _, _, value in group_rows]
        columns = (
            accumulate(v or 0 for v in values),
            [None, *values],
            [*values[1:], None],
        )
        expected += [
            (*group_row, *computed)
            for group_row, *computed in zip(group_rows, *columns)
        ]

    value = col("value")
    result_df = scan_in_order(
        create_local_df(
            spark, rng.sample(rows, len(rows)), "name string, step int, value int"
        ),
        ["step"],
        group_by=["name"],
        sums={"so_far": value},
        previous={"before": value},
        following={"after": value},
        small_groups=small_groups,
    )
    assert_same_rows(result_df.collect(), expected)


def test_duplicate_rows_get_distinct_row_numbers(spark):
    values = [5] * 200 + list(range(100))
    numbered_df = add_row_numbers(
        create_local_df(spark, zip(values), "value int"), [desc("value")], "place"
    )
    assert rows_of(numbered_df, "place", "value") == list(
        enumerate(sorted(values, reverse=True), 1)
    )


def test_total_includes_rows_outside_top_k(spark):
    rows = [("x", None, 5), ("x", 1, 5), ("x", 2, -20), (None, 1, 3)]
    df = create_local_df(spark, rows, "name string, key int, amount int")
    assert rows_of(top_k_with_total(df, 2, "amount", ["key"], ["name"])) == [
        (1, None, 1, 3, 3),
        (1, "x", None, 5, -10),
        (2, "x", 1, 5, -10),
    ]


def test_exact_quantiles(spark):
    rng = random.Random(0)
    rows = [
        (
            Decimal(rng.randrange(-(10**7), 10**7)) / 100,
            rng.choice([Decimal(1), Decimal(2), None]),
        )
        for _ in range(1001)
    ]
    quantiles = {"low": Fraction(1, 200), "middle": Fraction(1, 2), "top": Fraction(1)}
    df = create_local_df(spark, rows, "spread decimal(18,2), tied decimal(18,2)")
    expected = []
    for name, column in zip(df.columns, zip(*rows)):
        values = sorted(value for value in column if value is not None)
        expected.append(
            (
                name,
                *(values[math.ceil(q * len(values)) - 1] for q in quantiles.values()),
            )
        )
    assert rows_of(compute_exact_quantiles(df, df.columns, quantiles)) == expected


def test_monetary_unit_sample_uses_inclusive_upper_bounds(spark):
    amounts = {-(2**62): "1", 2: "2", 9000: "1", 2**62: "4", 5: "0", None: "9"}
    rows = [(key, Decimal(amount)) for key, amount in amounts.items()]
    df = create_local_df(spark, rows, "key bigint, amount decimal(18,2)")
    sample_df = monetary_unit_sample(df, "key", "amount", points=4)
    assert rows_of(sample_df) == [(-(2**62), 1, 1, 1), (2, 2, 3, 1), (2**62, 4, 8, 2)]


@pytest.mark.parametrize("small_group", [100, 10_000])
def test_scd2_history_handles_key_spanning_partitions(spark, monkeypatch, small_group):
    monkeypatch.setattr(ordered, "SMALL_GROUP", small_group)
    rng = random.Random(0)
    changes = [
        make_change(
            i,
            rng.choice("UUUD"),
            rng.randrange(150),
            make_order(key, rng.choice([1, None]), "1"),
        )
        for i, key in enumerate(rng.choices([1, 2, 2, 2, 2, 3], k=400))
    ]
    expected = []
    for key in (1, 2, 3):
        latest_by_timestamp = {
            c["changed_at"]: c for c in changes if c["o_orderkey"] == key
        }
        versions = []
        for changed_at, c in sorted(latest_by_timestamp.items()):
            is_open = bool(versions) and versions[-1][-1] is None
            if is_open and c["op"] != "D" and versions[-1][2] == c["o_custkey"]:
                continue
            if is_open:
                versions[-1][-1] = changed_at
            if c["op"] != "D":
                versions.append(
                    [key, len(versions) + 1, c["o_custkey"], changed_at, None]
                )
        expected += versions
    changes_df = create_df(spark, ORDER_CHANGES, rng.sample(changes * 2, 800))
    assert_same_rows(
        build_scd2_history(changes_df, ["o_orderkey"], ["o_custkey"]).collect(),
        expected,
    )


def test_connected_components_on_long_chains_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [
        *pairwise(range(200)),
        *pairwise(rng.sample(range(1000, 1200), 200)),
        (5000, 5000),
    ]
    edges += [(rng.randrange(-150, 0), rng.randrange(-150, 0)) for _ in range(110)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    ]
    result_df = connected_components(
        create_local_df(spark, edges, "a bigint, b bigint")
    )
    assert_same_rows(result_df.collect(), expected)


def test_shared_value_produces_linear_edge_count(spark):
    nodes_df = spark.range(500).withColumn("value", lit("shared"))
    assert build_edges_by_shared_value(nodes_df, "id", "value").count() <= 500


def test_sigma_clip_never_restores_dropped_outliers(spark):
    rng = random.Random(0)
    groups = {
        "skewed": [rng.lognormvariate(0, 1.2) for _ in range(400)],
        "swamped": [rng.gauss(1, 0.001) for _ in range(300)] + [1.01, 1.5, 40.0, 1e9],
        "equal": [0.1] * 30 + [9.0],
        "on the bounds": [1.0] * 17 + [0.5, 1.5],
        None: [4.0],
    }
    expected = []
    for name, values in groups.items():
        inliers, previous = values, None
        while inliers != previous:
            mean, margin = statistics.mean(inliers), (
                3 * statistics.stdev(inliers) if inliers[1:] else 0.0
            )
            inliers, previous = [
                v for v in inliers if mean - margin <= v <= mean + margin
            ], inliers
        expected.append(
            (name, len(values), len(inliers), mean, mean - margin, mean + margin)
        )
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    result_df = sigma_clip(
        create_local_df(spark, rows, "name string, value double"), "name", "value"
    )
    assert_same_rows(result_df.collect(), expected)


def test_derived_measures_are_ratios_of_totals_at_any_grain(spark):
    sales = [("north", 1), ("north", 3), (None, 4)]
    view = MetricView(
        create_local_df(spark, sales, "area string, amount int"),
        dimensions={"area": upper("area")},
        measures={"sold": F.sum("amount"), "_sales": count("*")},
        overall={"_all": "sold"},
        derived={"mean": expr("sold / _sales"), "share": expr("mean * _sales / _all")},
    )
    assert rows_of(view.by("area")) == [(None, 4, 4.0, 0.5), ("NORTH", 4, 2.0, 0.5)]
    assert_same_rows(view.by().collect(), [(8, 8 / 3, 1.0)])
    multi_grain_df = view.at_grains({"area": ["area"], "all": []})
    assert Counter(row.grain for row in multi_grain_df.collect()) == {
        "area": 2,
        "all": 1,
    }
    with pytest.raises(ValueError, match="colour"):
        view.by("colour")
