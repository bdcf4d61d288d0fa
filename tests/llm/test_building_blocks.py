"""Test the shared distributed primitives against brute-force references."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from airledger.llm.common import pair_sort
from airledger.llm.common.components import connected_components
from airledger.llm.common.count_min import CountMin
from airledger.llm.common.documents import in_blocks, word_count
from airledger.llm.common.prefix_sums import with_prefix_sum
from airledger.llm.common.tiles import TILE_KEY, assign_tiles, drop_singleton_buckets
from airledger.sources.scratch import Workspace
from tests.checks import (
    KEEP_SMALL_PARTITIONS,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)
from tests.llm.corpus import (
    WORD_PATTERN,
    make_corpus_with_duplicates,
    make_documents,
    find_min_reachable,
)


def test_prefix_sums_span_partitions_of_skewed_group(spark):
    rng = random.Random(0)
    totals = Counter()
    expected = {}
    rows = [
        (rng.choice(["hot", "hot", "cold", None]), position, rng.randrange(9))
        for position in range(600)
    ]
    for group, position, amount in rows:
        expected[position] = totals[group]
        totals[group] += amount
    df = spark.createDataFrame(rows[::-1], "g string, place int, amount int")
    with settings(spark, KEEP_SMALL_PARTITIONS), Workspace(spark, "test") as workspace:
        result_df = with_prefix_sum(
            df, "before", F.col("amount"), ["g"], ["place"], workspace
        )
        assert dict(collect_sorted_rows(result_df, "place", "before")) == expected


def test_connected_components_handles_chain_hub_self_loop_and_null(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(150, spoke) for spoke in range(100, 200)],
        (300, 300),
    ]
    with Workspace(spark, "test") as workspace:
        actual = collect_sorted_rows(
            connected_components(
                spark.createDataFrame([*edges, (7, None)], "a long, b long"), workspace
            )
        )
    assert actual == [
        (node, root)
        for node, root in find_min_reachable(range(301), edges).items()
        if node != root
    ]


def test_tiles_have_bounded_size_and_cover_all_pairs(spark):
    postings_df = spark.range(400).selectExpr(
        "id", "0 AS route", "greatest(id, 299) AS bucket"
    )
    members_df = (
        assign_tiles(drop_singleton_buckets(postings_df, ["bucket"], "id"), "id", 30)
        .groupBy(*TILE_KEY)
        .agg(F.collect_list("id"))
    )
    tiles = [row[-1] for row in members_df.collect()]
    assert max(map(len, tiles)) < 100
    assert (
        len({(left, right) for tile in tiles for left in tile for right in tile})
        == 300 * 300
    )


def test_count_min_finds_all_duplicates_with_few_false_positives_and_reuses_shuffle(
    spark,
):
    def extract_items(texts):
        return texts.data.view("<u8")

    def filter_repeated(keys, texts, is_repeated):
        return keys.select(["doc_id"]).filter(is_repeated(extract_items(texts)))

    df = spark.range(20_000).selectExpr(
        "id AS doc_id", "lpad(id % 19000, 8, '0') AS text"
    )
    for sketch in (CountMin.for_items(20_000), CountMin(width=30_000_000)):
        result_df = sketch.two_passes(
            in_blocks(df, 20_000)[0], extract_items, filter_repeated, "doc_id long"
        )
        flagged_ids = {row.doc_id for row in result_df.collect()}
        assert (
            flagged_ids >= {*range(1000), *range(19_000, 20_000)}
            and len(flagged_ids) < 2200
        )
    assert "ReusedExchange" in get_physical_plan(result_df)


def test_pair_sort_finds_min_value_per_key_across_blocks_and_shards(spark):
    rng = np.random.default_rng(2)
    keys = rng.integers(0, 600, (3, 2, 150_000)).astype(np.uint64)
    values = rng.integers(-(2**63), 2**63 - 1, (3, 150_000))
    expected = np.full((600, 600), 2**63 - 1)
    np.minimum.at(expected, (keys[:, 0], keys[:, 1]), values)
    blocks = [
        pair_sort.Pairs(*key_halves, block_values)
        for key_halves, block_values in zip(keys, values, strict=True)
    ]
    runs = pa.concat_tables(
        [pairs.runs(block, shards=2) for block, pairs in enumerate(blocks)]
    )
    results = pair_sort.reduce_runs(spark.createDataFrame(runs)).toArrow()
    for block, pairs in enumerate(blocks):
        block_results = results.filter(results["block"].to_numpy() == block)
        assert (
            pairs.least_values(block_results) == expected[pairs.left, pairs.right]
        ).all()


def test_in_blocks_deduplicates_identical_rows(spark):
    blocks_df, total_bytes = in_blocks(
        make_documents(spark, [(1, "same")] * 50 + [(1, "other"), (None, None)]), 100
    )
    assert (blocks_df.count(), total_bytes) == (3, 9)


def test_word_count_matches_regex(spark):
    rows = make_corpus_with_duplicates()
    counts = dict(make_documents(spark, rows).select("doc_id", word_count()).collect())
    assert counts == {
        doc_id: len(WORD_PATTERN.findall(text or "")) for doc_id, text in rows
    }
