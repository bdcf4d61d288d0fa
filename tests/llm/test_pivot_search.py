import numpy as np
import pyarrow as pa

from airledger.llm import pivot_search
from airledger.llm.pivot_search import PivotIndex, quantize
from tests.checks import KEEP_SMALL_PARTITIONS, collect_sorted_rows, settings
from tests.llm.corpus import with_conflicting_columns


def make_quantized_embeddings(spark, rows):
    return quantize(
        with_conflicting_columns(
            spark.createDataFrame(rows, "vec_id long, embedding array<float>")
        )
    )


def test_matches_brute_force_with_clusters_ties_and_varying_norms(spark):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((12, 6))[
        rng.integers(0, 12, 1500)
    ] + 0.1 * rng.standard_normal((1500, 6))
    vectors[::3], vectors[5::40] = vectors[0], 0
    vectors[1::7] *= rng.uniform(0.1, 3, (len(vectors[1::7]), 1))
    quantized = np.floor(256 * vectors.astype(np.float32).astype(float)).astype(int)
    expected = []
    for query_id in range(0, 1500, 5):
        scores = (quantized @ quantized[query_id]).tolist()
        top_ids = sorted(
            set(range(1500)) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:5]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    df = make_quantized_embeddings(spark, list(enumerate(vectors.tolist())))
    with settings(spark, KEEP_SMALL_PARTITIONS):
        result_df = PivotIndex.build(df, page_rows=300).top_k(
            df.filter("vec_id % 5 = 0"), 5, block_queries=100
        )
    assert collect_sorted_rows(result_df) == expected


def test_page_search_prunes_distant_annuli(monkeypatch):
    angles = np.linspace(0, 3, 2560)
    circle = np.column_stack([1e5 * np.cos(angles), 1e5 * np.sin(angles)]).astype(int)
    page = pa.table(
        {
            "vec_id": range(2560),
            "vector": list(circle),
            "distance": np.hypot(*(circle - circle[0]).T),
        }
    )
    query = (
        page.slice(1000, 1)
        .rename_columns({"vec_id": "query_id"})
        .append_column("query", [[0]])
    )
    calls = []
    original_products = pivot_search._products
    monkeypatch.setattr(
        pivot_search,
        "_products",
        lambda *args: calls.append(1) or original_products(*args),
    )
    hits = pivot_search._search_page(
        query.append_column("floor", pa.nulls(1, pa.int64())), page, 3, 2
    )
    assert (
        hits["score"].to_pylist()
        == sorted(np.delete(circle, 1000, axis=0) @ circle[1000])[:-4:-1]
    )
    assert len(calls) <= 2


def test_handles_edge_case_rows(spark):
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [float("nan"), 1.0]),
        (8, [float("inf"), 1.0]),
        (9, [1e30, 1.0]),
    ]
    rows = [
        (0, [1.0, -0.001]),
        (0, [1.0, -0.001]),
        (1, [-1.0, 1.0]),
        (2, [4e6]),
        (3, []),
        (None, [1.0, 1.0]),
    ]
    df = make_quantized_embeddings(spark, rows + invalid_rows)
    index = PivotIndex.build(df)
    expected = [
        (0, 1, 2, 256 * 1_024_000_000),
        (0, 2, 3, 0),
        (0, 3, 1, -256 * 256 - 256),
    ]
    assert (
        collect_sorted_rows(index.top_k(df.filter("vec_id IN (0, 5)"), 5)) == expected
    )


def test_handles_empty_index(spark):
    assert (
        PivotIndex.build(make_quantized_embeddings(spark, []))
        .top_k(make_quantized_embeddings(spark, [(0, [1.0, 2.0])]), 5)
        .collect()
        == []
    )
