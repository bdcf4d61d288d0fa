import random
from itertools import combinations

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from airledger.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.checks import get_physical_plan
from tests.llm.corpus import (
    make_corpus_with_duplicates,
    make_documents,
    find_min_reachable,
    generate_text,
    with_conflicting_columns,
)


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_matches_brute_force(spark):
    long_text = generate_text("near", 3000)
    rows = make_corpus_with_duplicates() + [
        (300 + n, f"{long_text} {generate_text(n, n)}") for n in range(12)
    ]
    rows += [
        (400, "Two Words"),
        (401, "two\x0bwords"),
        (402, "É a b"),
        (403, "é a b"),
        (404, "a b c d"),
    ]
    fingerprints = {doc_id: simhash(text) for doc_id, text in rows}
    component_ids = find_min_reachable(
        fingerprints,
        [
            pair
            for pair in combinations(fingerprints, 2)
            if hamming_distance(*map(fingerprints.get, pair)) <= 2
        ],
    )
    assert any(
        fingerprints[doc_id] != fingerprints[root]
        for doc_id, root in component_ids.items()
    )
    actual = find_near_duplicate_groups(make_documents(spark, rows)).collect()
    assert sorted(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == sorted(
        (doc_id, fingerprints[doc_id], component_ids[doc_id]) for doc_id in fingerprints
    )


@pytest.mark.parametrize("bits", [0, 2, 4])
def test_tiling_buckets_preserves_connected_components(spark, bits):
    rng, fingerprints = random.Random(bits), set()
    for _ in range(4):
        base_fingerprint = rng.getrandbits(64)
        for _ in range(120):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, bits + 2))
            )
            fingerprints.add((base_fingerprint ^ flip_mask) - 2**63)
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    edges = build_fingerprint_edges(df, bits, part_rows=4).collect()
    expected_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= bits
    ]
    assert find_min_reachable(fingerprints, edges) == find_min_reachable(
        fingerprints, expected_edges
    )


def collect_fingerprint_edges(spark, fingerprints, max_distance, **options):
    df = spark.createDataFrame(pa.table({"fingerprint": sorted(fingerprints)}))
    return build_fingerprint_edges(df, max_distance, **options).collect()


@pytest.mark.parametrize("bits", [1, 2, 3, 4, 5])
def test_finds_pairs_regardless_of_which_bytes_differ(spark, bits):
    rng = random.Random(bits)
    flip_masks = [
        sum(1 << 8 * position for position in positions)
        for positions in combinations(range(8), bits)
    ]
    pairs = [
        (value := rng.getrandbits(63), value ^ flip_mask) for flip_mask in flip_masks
    ]
    edges = collect_fingerprint_edges(
        spark, [value for pair in pairs for value in pair], bits
    )
    assert set(map(frozenset, edges)) == set(map(frozenset, pairs))


def test_skewed_bucket_preserves_connected_components(spark):
    """All fingerprints share bytes 0, 1, 4 and 5; for some pairs, these are the only two matching byte groups."""
    rng = random.Random(0)
    free_bits = [*range(16, 32), *range(48, 63)]
    fingerprints = {
        rng.getrandbits(63) & sum(1 << bit for bit in free_bits) for _ in range(300)
    }
    fingerprints |= {
        value ^ sum(1 << bit for bit in rng.sample(free_bits, rng.randint(1, 3)))
        for value in fingerprints
    }
    expected_edges = [
        pair for pair in combinations(fingerprints, 2) if hamming_distance(*pair) <= 2
    ]
    assert find_min_reachable(
        fingerprints, collect_fingerprint_edges(spark, fingerprints, 2, part_rows=8)
    ) == find_min_reachable(fingerprints, expected_edges)


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    text_a, text_b, text_c = (generate_text(n, 40) for n in range(3))
    rows = [
        (5, text_a),
        (3, text_a),
        (3, text_a),
        (3, text_a.upper()),
        (None, text_a),
        (None, text_b),
        (3, text_c),
        (8, None),
        (9, " "),
    ]
    df = with_conflicting_columns(make_documents(spark, rows))
    deduplicated_df = drop_near_duplicates(df)
    assert (
        deduplicated_df.columns == df.columns
        and "Exchange"
        not in get_physical_plan(deduplicated_df).partition("SortMergeJoin")[0]
    )
    actual = sorted(
        (row.doc_id or 0, (row.text or "").lower(), row.fingerprint)
        for row in deduplicated_df.collect()
    )
    assert actual == sorted(
        [(0, text_b, "mine"), (3, text_a, "mine"), (3, text_c, "mine"), (8, "", "mine")]
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []
