import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from airledger.llm.kernels.flow import Arc, min_cost_flow
from airledger.llm.sharding import Shards, plan_shard_transfers, reshard
from tests.checks import collect_sorted_rows
from tests.llm.corpus import make_documents, generate_text, with_conflicting_columns


def write_shards(df, output_dir):
    df.write.parquet(str(output_dir))
    return Shards.of_table(df.sparkSession, str(output_dir))


def get_shard_sizes(shards):
    sizes, slots = Counter(), defaultdict(list)
    for row in shards.read().collect():
        sizes[row.shard] += len((row.text or "").encode()) + 16
        slots[row.shard].append(row.slot)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return sizes


@pytest.mark.parametrize("seed", range(20))
def test_min_cost_flow_solves_assignment_problems(seed):
    rng = random.Random(seed)
    costs = {(row, column): rng.randrange(6) for row in range(5) for column in "abcde"}
    arcs = [Arc(*pair, 1, cost) for pair, cost in costs.items()]
    arcs += [Arc("in", row, 1, 0) for row in range(5)] + [
        Arc(column, "out", 1, 0) for column in "abcde"
    ]
    flow = min_cost_flow(arcs, "in", "out")
    min_cost = min(
        sum(map(costs.get, enumerate(order))) for order in permutations("abcde")
    )
    assert (
        sum(flow) == 15
        and sum(units * arc.cost for units, arc in zip(flow, arcs, strict=True))
        == min_cost
    )


def test_transfer_plan_moves_only_surplus():
    assert plan_shard_transfers({0: 70, 1: 10, 5: 10}, [30, 30, 30]) in (
        {(0, 0): 30, (1, 1): 10, (0, 2): 30, (0, 1): 10, (5, 1): 10},
        {(0, 0): 30, (1, 1): 10, (0, 2): 20, (0, 1): 20, (5, 2): 10},
    )


def test_reshard_preserves_rows_and_balances_with_low_data_movement(spark, tmp_path):
    rows = [
        (n, "hot " * 20 if n % 3 == 0 else generate_text(n % 1480, 5 + n % 40))
        for n in range(1500)
    ]
    old_shards = write_shards(make_documents(spark, rows), tmp_path / "old [1] 100%")
    old_sizes = get_shard_sizes(old_shards)
    result = reshard(old_shards, [1] * 5, str(tmp_path / "new [1]"), file_bytes=20_000)
    new_sizes = get_shard_sizes(result.shards)
    target_size = old_sizes.total() / 5
    assert collect_sorted_rows(result.shards.read(), "doc_id", "text") == rows
    assert new_sizes.keys() == set(range(5)) and all(
        abs(size - target_size) < 0.01 * target_size for size in new_sizes.values()
    )
    assert result.moved_bytes <= 1.05 * sum(
        size - target_size for size in old_sizes.values()
    )
    assignments = set(
        collect_sorted_rows(
            result.shards.read().filter("text NOT LIKE 'hot%'"), "text", "shard"
        )
    )
    assert len(assignments) == len(dict(assignments))


def test_unaffected_shards_keep_their_files(spark, tmp_path):
    df = spark.range(0, 300, 1, 3).selectExpr(
        "id AS doc_id", "lpad(id, 84, '-') AS text"
    )
    old_shards = write_shards(df, tmp_path / "old")
    assert reshard(old_shards, [1, 1, 1], str(tmp_path / "same")) == (
        old_shards,
        set(),
        0,
    )
    result = reshard(old_shards, [1, 2], str(tmp_path / "fewer"))
    assert (result.rewritten, result.moved_bytes, result.shards.files[0]) == (
        {1},
        10_000,
        old_shards.files[0],
    )
    result.shards.save(str(tmp_path / "manifest"))
    loaded = Shards.load(spark, str(tmp_path / "manifest"))
    assert get_shard_sizes(loaded) == {0: 10_000, 1: 20_000}
    second_result = reshard(loaded, [1, 1, 1], str(tmp_path / "more"))
    assert (
        second_result.rewritten,
        second_result.moved_bytes,
        get_shard_sizes(second_result.shards),
    ) == ({1, 2}, 10_000, get_shard_sizes(old_shards))


def test_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    rows = [(None, None), (1, ""), (2, "é"), (2, "é"), (3, "x" * 500_000)]
    old_shards = write_shards(
        with_conflicting_columns(make_documents(spark, rows)), tmp_path / "old"
    )
    shards = reshard(old_shards, [1] * 8, str(tmp_path / "new")).shards
    assert collect_sorted_rows(shards.read(), "doc_id", "text", "row") == [
        (*row, "mine") for row in rows
    ]
    assert get_shard_sizes(shards).total() == 500_004 + 5 * 16


def test_handles_empty_input(spark, tmp_path):
    result = reshard(
        write_shards(make_documents(spark, []), tmp_path / "old"),
        [1, 1],
        str(tmp_path / "new"),
    )
    assert result.shards.read().collect() == [] and not (tmp_path / "new").exists()
