import random
from collections import Counter

import pytest

from airledger.llm.mixing import mix_sources, plan_mix
from tests.checks import KEEP_SMALL_PARTITIONS, collect_sorted_rows, settings
from tests.llm.corpus import make_documents, with_conflicting_columns


def test_targets_are_capped_at_max_epochs_and_excess_is_redistributed(spark):
    sizes = {"B": 10, "a": 100, "\uffff": 1000, "😀": 400, None: 490}
    rows = [(n, "w " * size, source) for n, (source, size) in enumerate(sizes.items())]
    plan_df = plan_mix(make_documents(spark, rows), (5, 2, 1), budget=1.5, max_epochs=2)
    targets = {row.source: row.target for row in plan_df.collect()}
    assert targets == pytest.approx(
        {"B": 20, "a": 200, "\uffff": 1000, "😀": 800, None: 980}
    )


def test_word_counts_approximate_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [(n, "w " * rng.randint(1, 60), rng.choice("abccccd")) for n in range(1500)]
    with settings(spark, KEEP_SMALL_PARTITIONS):
        plan_df = plan_mix(
            make_documents(spark, rows), (5, 2, 1), budget=1.1, max_epochs=2
        )
    sampled_words = Counter()
    plan_rows = plan_df.collect()
    for row in plan_rows:
        assert abs(row.copies - row.target / row.source_size) < 1 and row.copies <= 2
        sampled_words[row.source] += row.copies * row.size
    assert all(abs(sampled_words[row.source] - row.target) <= 60 for row in plan_rows)
    assert {row.copies for row in plan_rows} == {0, 1, 2}
    assert collect_sorted_rows(plan_df) == collect_sorted_rows(
        plan_mix(make_documents(spark, rows[::-1]), (5, 2, 1), budget=1.1, max_epochs=2)
    )


def test_handles_edge_case_rows_named_weights_and_conflicting_columns(spark):
    rows = [(1, "a b", None), (1, "a b", None), (None, "c", None)]
    rows += [(2, None, "blank"), (3, "", "blank"), (4, "d", "out")]
    df = with_conflicting_columns(make_documents(spark, rows))
    mixed_df = mix_sources(df, {None: 1, "blank": 9}, budget=5, max_epochs=2)
    assert mixed_df.columns == df.columns
    assert (
        collect_sorted_rows(mixed_df, "doc_id", "times")
        == [(None, "mine")] * 2 + [(1, "mine")] * 4
    )


def test_handles_empty_input(spark):
    assert mix_sources(make_documents(spark, []), (1,)).collect() == []
