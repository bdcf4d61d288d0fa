"""Test the jobs and the pipeline on the smallest realistic datasets against Python or SQL references."""

import re
import zlib
from collections import Counter
from hashlib import sha256
from itertools import combinations
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from airledger.llm import jobs, reference_sql
from airledger.llm.secret_scan import scan_text
from airledger.llm.tokens import resolve_tokenizer_path
from tests.checks import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    WORD_PATTERN,
    find_min_reachable,
    needs_tokenizers,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_simhash import hamming_distance, simhash
from tests.llm.test_suffix_dedup import brute_force


@pytest.fixture(scope="module")
def corpus_dir(sample_dir):
    return str(Path(sample_dir).with_name("sf0.001"))


def read_texts(data_dir):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def texts(corpus_dir):
    return read_texts(corpus_dir)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.nearest_embeddings, reference_sql.NEAREST_EMBEDDINGS),
        (jobs.repeated_window_removal, reference_sql.REPEATED_WINDOW_REMOVAL),
    ],
    ids=["nearest_embeddings", "repeated_window_removal"],
)
def test_job_matches_reference_sql(spark, corpus_dir, job, sql):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{corpus_dir}/{table}.parquet'"
            )
        assert_same_rows(job(spark, corpus_dir), connection.sql(sql).to_arrow_table())


def test_repeated_byte_removal(spark, corpus_dir, texts):
    assert collect_sorted_rows(jobs.repeated_byte_removal(spark, corpus_dir)) == [
        (doc_id, size, num_removed, len(spans), sha256(kept_bytes).hexdigest())
        for doc_id, (size, num_removed, spans, kept_bytes) in brute_force(
            texts.items(), 100
        ).items()
    ]


@needs_tokenizers
def test_sequence_packing(spark, corpus_dir, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.TOKENIZER))
    pieces_df = jobs.sequence_packing(spark, corpus_dir)
    assert pieces_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    token_ids = {
        doc_id: np.array([*tokenizer.encode(text).ids, 2], "<u4")
        for doc_id, text in texts.items()
    }
    seq_lengths = Counter()
    for row in pieces_df.orderBy("offset").collect():
        assert row.ids_crc32 == zlib.crc32(
            token_ids[row.doc_id][row.start : row.start + row.length]
        )
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    assert max(seq_lengths.values()) == 1024 and seq_lengths.total() == sum(
        map(len, token_ids.values())
    ) > 1000 * len(seq_lengths)


def test_quality_scores_on_held_out_labels(spark, sample_dir):
    labels_df = jobs.read_table(spark, sample_dir, "labels")
    scored_rows = (
        jobs.quality_scores(spark, sample_dir).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    assert (
        np.mean([row.predicted == row.quality for row in scored_rows if row.held_out])
        >= 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark, corpus_dir):
    stats_df = jobs.compute_document_statistics(
        jobs.read_table(spark, corpus_dir, "documents")
    )
    labels_df = jobs.read_table(spark, corpus_dir, "labels")
    flipped_df = labels_df.withColumn(
        "quality", labels_df["quality"].bitwiseXOR(jobs.is_held_out().cast("int"))
    )
    model, flipped_model = (
        jobs.train_quality_model(stats_df, df) for df in (labels_df, flipped_df)
    )
    assert np.allclose(
        model.good.whitening, flipped_model.good.whitening
    ) and np.allclose(model.poor.mean, flipped_model.poor.mean)


def test_simhash_duplicates(spark, corpus_dir, texts):
    fingerprints = {doc_id: simhash(text) for doc_id, text in texts.items()}
    component_ids = find_min_reachable(
        fingerprints,
        [
            pair
            for pair in combinations(fingerprints, 2)
            if hamming_distance(*map(fingerprints.get, pair)) <= 2
        ],
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert collect_sorted_rows(jobs.simhash_duplicates(spark, corpus_dir)) == expected


def test_secret_findings(spark, sample_dir):
    patterns = {
        "assign": (
            r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    expected = []
    for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        findings = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in patterns.items()
            for match in re.finditer(pattern, row["text"])
            if len(match[group]) >= min_length
        ]
        serialized = ",".join(
            ":".join(map(str, span))
            for span in sorted(findings, key=lambda span: span[1])
        )
        expected.append(
            (
                row["doc_id"],
                *map(serialized.count, patterns),
                sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert any(row[-1] for row in expected)
    assert collect_sorted_rows(jobs.secret_findings(spark, sample_dir)) == sorted(
        expected
    )


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    # The credentials are fake. In the second text, the hex match overlaps the key name.
    texts = [
        f"é Token = '{'ab' * 12}'",
        f"{'0' * 23}api_key:madeup",
        "secret=short",
        None,
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    spans = ["assign:2:35,hex:11:35", "hex:0:24,assign:23:37", "", ""]
    findings_df = jobs.secret_findings(spark, str(tmp_path))
    assert collect_sorted_rows(findings_df, "doc_id", "base_sha256") == [
        *enumerate(sha256(doc_spans.encode()).hexdigest() for doc_spans in spans)
    ]
    assert collect_sorted_rows(findings_df, "doc_id", "spans")[:2] == [
        *enumerate(spans[:2])
    ]


def test_balanced_shards(spark, sample_dir):
    assignments = jobs.balanced_shards(spark, sample_dir).collect()
    sizes = Counter()
    for row in assignments:
        sizes[row.shard] += row.size
    assert sorted(sizes) == list(range(40)) and max(sizes.values()) < 1.02 * min(
        sizes.values()
    )
    encoded_texts = {
        doc_id: text.encode() for doc_id, text in read_texts(sample_dir).items()
    }
    expected = [
        (doc_id, len(raw) + 16, zlib.crc32(raw))
        for doc_id, raw in encoded_texts.items()
    ]
    assert sorted(row[:3] for row in assignments) == sorted(expected)


def test_source_mix(spark, corpus_dir, texts):
    plan = jobs.source_mix(spark, corpus_dir).collect()
    assert {row.doc_id: row.size for row in plan} == {
        doc_id: len(WORD_PATTERN.findall(text)) for doc_id, text in texts.items()
    }
    assert sum({row.source: row.target for row in plan}.values()) == pytest.approx(
        1.5 * sum(row.size for row in plan)
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in plan)


def run_all_stages(spark, docs_df, data_dir, output_dir):
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, data_dir).write.parquet(str(output_dir / name))
        docs_df = spark.read.parquet(str(output_dir / name))
        results.append(docs_df)
    return results


@needs_tokenizers
def test_pipeline_applies_every_stage_and_handles_edge_case_rows(
    spark, corpus_dir, texts, tmp_path
):
    clean_df = jobs.read_table(spark, corpus_dir, "documents")
    quality = dict(
        jobs.read_table(spark, corpus_dir, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    good_text = max((texts[doc_id] for doc_id in quality if quality[doc_id]), key=len)
    # The password is fake.
    secret_row = (900, f"{good_text[:3000]} password=n0t-a-real-one", None, None, None)
    edge_cases = [
        secret_row,
        secret_row,
        (None, good_text[-3000:], None, None, None),
        (901, None, None, None, None),
        (902, "", "", "", 0),
    ]
    edge_cases.append((903, generate_text(0, 200_000), "", "", 0))
    docs_df = with_conflicting_columns(
        clean_df.union(spark.createDataFrame(edge_cases, clean_df.schema))
    )
    *stage_dfs, pieces_df = run_all_stages(spark, docs_df, corpus_dir, tmp_path)
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)

    filtered, deduplicated, redacted, mixed = (df.collect() for df in stage_dfs)
    assert {quality[row.doc_id] for row in filtered if row.doc_id in quality} == {1}
    assert sum(row.doc_id in quality for row in filtered) == sum(quality.values())
    assert len(deduplicated) < len(filtered)
    assert all(
        hamming_distance(*pair) > 2
        for pair in combinations([simhash(row.text) for row in deduplicated], 2)
    )
    assert len(redacted) == len(deduplicated) and not any(
        scan_text(row.text or "") for row in redacted
    )
    assert [(row.text[-17:], row.n_chars) for row in redacted if row.doc_id == 900] == [
        ("password=<SECRET>", 3018)
    ]
    assert max(Counter(row.doc_id for row in mixed).values()) == 2
    assert pieces_df.filter("piece = 0").count() == len(mixed) > len(redacted)


@needs_tokenizers
def test_pipeline_handles_empty_input(spark, corpus_dir, tmp_path):
    for table in ("documents", "labels"):
        pq.write_table(
            pq.read_table(f"{corpus_dir}/{table}.parquet").slice(0, 0),
            tmp_path / f"{table}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
