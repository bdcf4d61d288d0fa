import pytest

from airledger.llm.substring_dedup import remove_repeated_windows
from tests.checks import KEEP_SMALL_PARTITIONS, settings
from tests.llm.corpus import (
    WORD_PATTERN,
    make_corpus_with_duplicates,
    make_documents,
    flags_to_spans,
    with_conflicting_columns,
)


def brute_force(rows, width):
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        words = WORD_PATTERN.findall(text or "")
        windows = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        removed = [False] * len(words)
        for start, window in enumerate(windows):
            if window in seen:
                removed[start : start + width] = [True] * width
        seen.update(windows)
        kept_text = " ".join(
            word
            for word, is_removed in zip(words, removed, strict=True)
            if not is_removed
        )
        results[doc_id] = (len(words), sum(removed), flags_to_spans(removed), kept_text)
    return results


@pytest.mark.parametrize(("width", "counters"), [(50, 16), (3, 0.001)])
def test_matches_brute_force_regardless_of_sketch_saturation(spark, width, counters):
    rows = make_corpus_with_duplicates()
    with settings(spark, KEEP_SMALL_PARTITIONS):
        result = remove_repeated_windows(
            make_documents(spark, rows), width, counters, block_bytes=10_000
        ).collect()
    actual = {
        row.doc_id: (row.n_words, row.n_removed, row.removed_spans, row.kept_text)
        for row in result
    }
    assert actual == brute_force(rows, width)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (None, "a b c d"),
        (5, "a b c"),
        (5, "a b c"),
        (5, "x a b c"),
        (6, "A b c\u00a0d"),
        (7, None),
    ]
    result = remove_repeated_windows(
        with_conflicting_columns(make_documents(spark, rows)), window_words=3
    ).collect()
    assert sorted(
        (row.doc_id or 0, row.n_removed, row.kept_text) for row in result
    ) == [
        *[(0, 3, "d"), (5, 0, "a b c"), (5, 0, "a b c")],
        *[(5, 0, "x a b c"), (6, 0, "A b c\u00a0d"), (7, 0, "")],
    ]
    assert {(row.variant, row.record, row.result_doc_id) for row in result} == {
        ("mine",) * 3
    }


def test_handles_empty_input(spark):
    assert remove_repeated_windows(make_documents(spark, [])).collect() == []
