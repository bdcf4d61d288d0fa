import random

import pytest

from airledger.llm.suffix_dedup import remove_repeated_bytes
from tests.checks import KEEP_SMALL_PARTITIONS, NO_BROADCASTS, settings
from tests.llm.corpus import (
    make_corpus_with_duplicates,
    make_documents,
    generate_text,
    flags_to_spans,
    with_conflicting_columns,
)


def brute_force(rows, length):
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        raw = (text or "").encode()
        removed = [False] * len(raw)
        for start in range(len(raw) - length + 1):
            if raw[start : start + length] in seen:
                removed[start : start + length] = [True] * length
            seen.add(raw[start : start + length])
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(raw, removed, strict=True)
            if not is_removed
        )
        results[doc_id] = (len(raw), sum(removed), flags_to_spans(removed), kept_bytes)
    return results


def collect_removal_results(result_df):
    rows = result_df.collect()
    return {
        row.doc_id: (row.n_bytes, row.n_removed, row.removed_spans, row.kept_bytes)
        for row in rows
    }


def test_matches_brute_force_with_small_blocks_and_multiple_batches(spark):
    rows = make_corpus_with_duplicates()
    with settings(spark, KEEP_SMALL_PARTITIONS | NO_BROADCASTS):
        result_df = remove_repeated_bytes(
            make_documents(spark, rows), block_bytes=2000, wave_bytes=1_500_000
        )
    assert collect_removal_results(result_df) == brute_force(rows, 100)


@pytest.mark.parametrize("length", [13, 37])
def test_matches_brute_force_with_repeated_half_windows(spark, length):
    rng = random.Random(length)
    fragments = ["".join(rng.choices("ab", k=length // 5)) for _ in range(5)]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(60)))) for n in range(80)
    ]
    assert collect_removal_results(
        remove_repeated_bytes(make_documents(spark, rows), length)
    ) == brute_force(rows, length)


def test_handles_edge_case_rows_and_conflicting_column_names(spark):
    text = generate_text(1, 60)[:150]
    other_text = generate_text(2, 60)[:120]
    rows = [
        (None, text),
        (7, text),
        (7, text),
        (8, text[:99]),
        (9, text[:100]),
        (1, other_text[:60]),
        (2, other_text[60:]),
    ]
    rows += [(3, other_text), (None, None)]
    result = remove_repeated_bytes(
        with_conflicting_columns(make_documents(spark, rows))
    ).collect()
    assert sorted((row.doc_id or 0, row.n_bytes, row.n_removed) for row in result) == [
        *[(0, 0, 0), (0, 150, 150), (1, 60, 0), (2, 60, 0), (3, 120, 0)],
        *[(7, 150, 0), (7, 150, 0), (8, 99, 0), (9, 100, 100)],
    ]
    assert {(row.variant, row.block, row["a.b"]) for row in result} == {("mine",) * 3}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(make_documents(spark, [])).collect() == []
