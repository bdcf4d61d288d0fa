import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from airledger.llm.kernels.bin_packing import best_fit, knapsack, pack_histogram
from airledger.llm.packing import assemble_sequences, pack_documents
from airledger.llm.tokens import SharedTokenizer, resolve_tokenizer_path
from tests.llm.corpus import (
    make_corpus_with_duplicates,
    make_documents,
    needs_tokenizers,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path("byte_bpe_50k.json")


def test_knapsack_maximizes_value():
    max_values, _ = knapsack(np.array([0, 0, 0, 4.0, 0, 7.0, 0, 0, 0, 0]))
    assert max_values.tolist() == [0, 0, 0, 4, 4, 7, 8, 8, 11, 12]


@pytest.mark.parametrize("scale", [1, 30, 10**10])
def test_pack_histogram_meets_demand_exactly_with_low_waste(scale):
    demand = (
        np.bincount(np.random.default_rng(0).integers(1, 90, 300), minlength=129)
        * scale
    )
    bins = pack_histogram(demand)
    packed_counts = np.zeros_like(demand)
    for lengths, count in bins.items():
        assert sum(lengths) <= 128 and count > 0
        np.add.at(packed_counts, list(lengths), count)
    assert (packed_counts == demand).all()
    assert bins.total() <= 1.003 * (demand @ np.arange(129)) / 128 + 2


def test_pack_histogram_beats_best_fit_decreasing_on_adversarial_input():
    demand = np.bincount(
        [51] * 600 + [27] * 600 + [26] * 600 + [23] * 1200, minlength=101
    )
    assert best_fit(Counter(), demand).total() == 1100
    assert pack_histogram(demand).total() <= 910


@needs_tokenizers
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    rng = random.Random(0)
    parts = [
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "'s",
        "'LL",
        "12",
        "the",
        "İ",
        "\x1c",
        "\x85",
        "\u00a0",
        " ",
        "...",
        "語",
    ]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(300)]
    texts += [
        f"a{chr(code)}b {chr(code)} 1{chr(code)}'s"
        for code in [*range(0x600), *range(0x1E00, 0x3100)]
    ]
    texts += [" a b ", " a", "b c", "s a", "x '", "", "x<|endoftext|>y", "😀 ａ"]
    texts += ["ab" * 20_000, " " * 200_000 + "a", ""]
    actual = SharedTokenizer.load(spark, resolve_tokenizer_path(name)).encode(
        pa.array(texts, pa.binary())
    )
    expected = Tokenizer.from_file(resolve_tokenizer_path(name)).encode_batch(
        texts, add_special_tokens=False
    )
    assert [ids.tolist() for ids in actual] == [encoding.ids for encoding in expected]


@needs_tokenizers
def test_documents_round_trip_through_packed_sequences(spark, path):
    rows = make_corpus_with_duplicates() + [
        (300, " a" * 63),
        (301, " a" * 64),
        (302, " a" * 127),
    ]
    pieces_df = pack_documents(
        with_conflicting_columns(make_documents(spark, rows)), path, capacity=64
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(pieces_df).collect()
    }
    rebuilt = defaultdict(list)
    for row in sorted(pieces_df.collect()):
        assert row.start == len(rebuilt[row.doc_id]) and (
            row.length == 64 or row.piece == 0
        )
        rebuilt[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    tokenizer = Tokenizer.from_file(path)
    assert rebuilt == {
        doc_id: [*tokenizer.encode(text or "").ids, 2] for doc_id, text in rows
    }
    sizes = list(map(len, sequences.values()))
    assert max(sizes) == 64 and sum(sizes) == sum(map(len, rebuilt.values())) > 64 * (
        len(sizes) - 6
    )


@needs_tokenizers
def test_packs_duplicate_rows_and_null_ids(spark, path):
    pieces = pack_documents(
        make_documents(spark, [(1, "a"), (1, "a"), (None, None)]), path
    ).collect()
    assert sorted((row.offset, row.length, row.doc_id) for row in pieces) == [
        (0, 2, 1),
        (2, 2, 1),
        (4, 1, None),
    ]
    assert len({row.sequence_id for row in pieces}) == 1


@needs_tokenizers
def test_handles_empty_input(spark, path):
    assert pack_documents(make_documents(spark, []), path).collect() == []
