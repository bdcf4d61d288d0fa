"""Small synthetic corpora and shared helpers for the tests."""

import os
import random
import re

import pytest
from pyspark.sql import functions as F

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

needs_tokenizers = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="set TOKENIZER_DIR"
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    *(
        "variant",
        "block",
        "start",
        "size",
        "rows",
        "copies",
        "times",
        "copy",
        "record",
        "score",
        "statistics",
    ),
    *(
        "fingerprint",
        "document_key",
        "n_removed",
        "removed_spans",
        "result_doc_id",
        "redacted",
        "secrets",
    ),
    *("shard", "slot", "row", "file", "new", "length", "vector", "node", "rank", "a.b"),
]


def generate_text(seed, num_words, vocab_size=5000):
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size):x}" for _ in range(num_words))


def make_documents(spark, rows):
    """Create a DataFrame with at most three partitions from (doc_id, text) or (doc_id, text, source) rows."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    return spark.createDataFrame(
        padded_rows, "doc_id long, text string, source string"
    ).coalesce(3)


def with_conflicting_columns(df):
    """Add every column in ``CONFLICTING_COLUMNS``, each set to the literal ``mine``."""
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def make_corpus_with_duplicates():
    """Return (doc_id, text) rows with unique, shuffled IDs.

    The texts cover exact and near duplicates, shared passages, internal repetition and edge cases.
    """
    passage = generate_text("passage", 70)
    base = generate_text("base", 400)
    edited = " ".join(
        "edit" if position % 90 == 45 else word
        for position, word in enumerate(base.split())
    )
    texts = [
        base,
        base,
        edited,
        base.replace(" ", "\t \n"),
        None,
        "",
        " \r\n",
        "short",
        "short",
        "la " * 300,
    ]
    texts += ["é€😀 " * 90, "é€😀 " * 60 + "ê", "\0" * 250, "x" * 40_000]
    texts += [generate_text("long", 9000), generate_text("long", 9100)]
    texts += [
        f"{generate_text(n, n)} {passage[: 40 + 15 * n]} {generate_text(-n, 20)}"
        for n in range(30)
    ]
    ids = random.Random(0).sample(range(-50, 200), len(texts))
    return list(zip(ids, texts, strict=True))


def flags_to_spans(flags):
    """Return a (start, end) span for each maximal run of true flags."""
    return [
        match.span()
        for match in re.finditer("1+", "".join("01"[flag] for flag in flags))
    ]


def find_min_reachable(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    component_ids = {node: node for node in nodes}
    while pending_edges := [
        (src, dst) for src, dst in edges if component_ids[src] != component_ids[dst]
    ]:
        for src, dst in pending_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids
