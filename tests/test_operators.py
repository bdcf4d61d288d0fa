"""Tests that compare the generic operators with brute-force results on small random tables."""

import random
import statistics
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from airledger.operators import graph
from airledger.operators.columns import per_layout, union_by_name
from airledger.operators.histograms import Measure, histogram, quantiles, summarize
from airledger.operators.sampling import cap_rows, sample_by_key
from airledger.operators.sequences import Ordering
from airledger.operators.spans import Spans
from tests.checks import KEEP_SMALL_PARTITIONS, collect_sorted_rows, settings


def test_histogram_medians_match_exact_medians(spark):
    rng = random.Random(1)
    choices = [None, -(2**31), -3, 0, 0, 1, 7, 2**31 - 1]
    groups = {
        group: rng.choices(choices, k=rng.randint(1, 9))
        for group in [None, *range(200)]
    }
    df = spark.createDataFrame(
        [(group, value) for group in groups for value in groups[group]], "g int, v int"
    )
    result_df = summarize(
        histogram(df, ["g"], ["v"]),
        ["g"],
        rows=Measure("v").rows(),
        median=Measure("v").median(),
    )
    non_null = {
        group: [value for value in values if value is not None]
        for group, values in groups.items()
    }
    assert collect_sorted_rows(result_df) == [
        (g, len(groups[g]), statistics.median(non_null[g]) if non_null[g] else None)
        for g in groups
    ]


def test_quantiles_use_nearest_rank(spark):
    rows = [(None, 5, 1), ("a", -2, 2), ("a", 0, 1), ("a", 9, 1)]
    counts_df = spark.createDataFrame(rows, "g string, v int, weight int")
    result_df = quantiles(
        counts_df, ["g"], "v", {"half": 0.5, "over_half": 0.51, "all": 1.0}
    )
    assert collect_sorted_rows(result_df) == [(None, 1, 5, 5, 5), ("a", 4, -2, 0, 9)]


def test_expressions_are_cached_per_schema_and_arguments(spark):
    calls = []

    @per_layout
    def build_shift_exprs(df, offset):
        calls.append((df.columns, offset))
        return {"shifted": F.col(df.columns[0]) + offset}

    cases = [
        (spark.range(1), 1),
        (spark.range(5, 6), 1),
        (spark.range(1), 2),
        (spark.range(1).toDF("n"), 1),
    ]
    build_shift_exprs(*cases[0]).clear()
    assert [
        df.withColumns(build_shift_exprs(df, offset)).first().shifted
        for df, offset in cases
    ] == [1, 6, 2, 1]
    assert calls == [(["id"], 1), (["id"], 2), (["n"], 1)]


@pytest.mark.parametrize("cap", [0, 1, 124, 125, 126, 999, 1000, 5000])
def test_row_cap_is_exact(spark, cap):
    df = spark.range(2000, numPartitions=8).filter("id % 2 = 0")
    ids = [row.id for row in cap_rows(df, cap).collect()]
    assert len(set(ids)) == len(ids) == min(cap, 1000)


def test_samples_are_nested_and_deterministic_by_key(spark):
    df = spark.range(5000)
    small_sample, large_sample = (
        set(collect_sorted_rows(sample_by_key(df, ["id"], rate))) for rate in (0.1, 0.5)
    )
    assert small_sample < large_sample
    subset_df = df.filter("id < 900").repartition(3)
    assert set(collect_sorted_rows(sample_by_key(subset_df, ["id"], 0.1))) == {
        row for row in small_sample if row[0] < 900
    }
    assert (
        set(collect_sorted_rows(sample_by_key(df, ["id"], 0.1, seed=1))) != small_sample
    )
    assert [sample_by_key(df, ["id"], rate).count() for rate in (0, 1)] == [0, 5000]


@pytest.mark.parametrize("max_rows, parts", [(10**6, 1), (40, 2)])
def test_window_results_do_not_depend_on_slicing(spark, max_rows, parts):
    rng = random.Random(2)
    rows, expected = [], set()
    for group, size in {None: 120, "hot": 300, "small": 5, "single": 1}.items():
        values = rng.choices(range(10), k=size)
        group_rows = [
            (group, position, value)
            for position, value in zip([*range(size - 1), None], values)
        ]
        window_results = zip([None, *values], [*values[1:], None], accumulate(values))
        rows += group_rows
        expected |= {
            (*row, *window_values)
            for row, window_values in zip(group_rows, window_results)
        }

    ordering = Ordering(["g"], ["position"])

    def add_window_columns(df):
        lag_lead_df = ordering.with_next(
            ordering.with_previous(df, "before", ["v"]), "after", ["v"]
        )
        return ordering.with_running_sum(lag_lead_df, "total", F.col("v"))

    unordered_df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "g string, position int, v int"
    )
    with settings(spark, KEEP_SMALL_PARTITIONS):
        split_dfs = ordering.split(unordered_df, max_rows)
    actual = collect_sorted_rows(
        union_by_name(map(add_window_columns, split_dfs)),
        "g",
        "position",
        "v",
        "before.v",
        "after.v",
        "total",
    )
    assert (len(split_dfs), len(actual), set(actual)) == (
        parts,
        len(expected),
        expected,
    )
    assert all(
        df.filter("g = 'hot'").select("_slice").distinct().count() > 2
        for df in split_dfs[1:]
    )


def test_span_totals_match_brute_force_sums(spark):
    rng = random.Random(3)
    events = [
        (event_id, rng.choice("ab"), rng.randint(-200, 200), rng.randint(-5, 9))
        for event_id in range(500)
    ]
    spans = Spans(7)
    blocks_df = spans.in_blocks(
        spark.createDataFrame(events, "id int, k string, second bigint, n int")
    )
    result_df = blocks_df.withColumn("total", spans.total("n", ["k"])).filter(
        spans.is_original()
    )
    assert collect_sorted_rows(result_df, "id", "total") == [
        (
            event_id,
            sum(
                n
                for _, k, second, n in events
                if k == key and start <= second < start + 7
            ),
        )
        for event_id, key, start, _ in events
    ]


def test_label_propagation_reaches_end_of_long_chain(spark):
    edges_df = spark.createDataFrame(
        [(node, node + 1) for node in range(23)] + [(50, 0)], "src int, dst int"
    )
    labels_df = graph.propagate_min_label(
        edges_df,
        spark.createDataFrame([(0, 0)], "node int, label int"),
        F.col("label") + 1,
    )
    assert collect_sorted_rows(labels_df) == [(node, node) for node in range(24)]


def solve_page_rank(edges, damping=0.85):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[nodes.index(target), nodes.index(source)] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    system_matrix = np.eye(len(nodes)) - damping * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                system_matrix, np.full(len(nodes), (1 - damping) / len(nodes))
            ),
        )
    )


_RNG = random.Random(4)
GRAPHS = {
    "one edge": [(0, 1, 5)],
    "star that only alternates": [
        edge for spoke in range(1, 9) for edge in ((0, spoke, spoke), (spoke, 0, 1))
    ],
    "long tail into a cycle": [(node, node + 1, 1) for node in range(30)]
    + [(30, 14, 1)],
    "sparse with dead ends": [
        (*_RNG.sample(range(60), 2), _RNG.randint(1, 500)) for _ in range(110)
    ],
}


@pytest.mark.parametrize("shape", GRAPHS)
def test_page_rank_matches_closed_form_solution(spark, shape):
    scores_df = graph.page_rank(
        spark.createDataFrame(GRAPHS[shape], "src int, dst int, weight int")
    )
    assert dict(collect_sorted_rows(scores_df)) == pytest.approx(
        solve_page_rank(GRAPHS[shape]), rel=1e-9
    )
