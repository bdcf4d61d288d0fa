import numpy as np

from airledger.llm.embedding_dedup import BinaryCodes, near_duplicate_vectors
from tests.checks import collect_sorted_rows
from tests.llm.corpus import find_min_reachable, with_conflicting_columns


def make_embeddings(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_similarity_estimates_are_unbiased_and_within_error_bounds():
    rng = np.random.default_rng(0)
    codes = BinaryCodes(0.98, bands=1, band_bits=4)
    vectors = normalize_vectors(rng.standard_normal((1500, 64)))
    perturbed = normalize_vectors(vectors + 0.025 * rng.standard_normal(vectors.shape))
    estimates, margins = codes.estimate(codes.encode(vectors), codes.encode(perturbed))
    errors = np.diag(estimates) - (vectors * perturbed).sum(axis=1)
    assert abs(errors.mean()) < 0.002
    assert (np.abs(errors) <= margins.ravel()).mean() > 0.998
    assert (estimates + margins >= 0.98).mean() < 0.001


def test_high_recall_and_no_false_positives_against_brute_force(spark):
    rng = np.random.default_rng(1)
    centroids = normalize_vectors(rng.standard_normal((120, 64)))
    cluster_ids = np.concatenate([np.zeros(250, int), rng.integers(0, 120, 500)])
    vectors = (centroids[cluster_ids] + 0.0175 * rng.standard_normal((750, 64))).astype(
        np.float32
    )
    vectors[-40:], cluster_ids[-40:] = vectors[300], cluster_ids[300]
    labels = (cluster_ids + (np.arange(750) % 9 == 0)) % 3
    normalized = normalize_vectors(vectors.astype(float))
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(750, dtype=bool)
    )
    expected_components = find_min_reachable(
        range(750), np.argwhere(adjacency).tolist()
    )

    df = make_embeddings(
        spark, list(zip(range(750), vectors.tolist(), labels.tolist(), strict=True))
    )
    ids, degrees, components, is_kept = np.array(
        collect_sorted_rows(near_duplicate_vectors(df, part_rows=32))
    ).T
    assert (degrees <= adjacency.sum(axis=1)).all()
    assert degrees.sum() >= 0.99 * adjacency.sum() > 10_000
    assert (components == list(expected_components.values())).mean() >= 0.99
    assert (is_kept == (ids == components)).all()


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    nan, inf = float("nan"), float("inf")
    unmatched = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, nan],
        [inf, 1.0],
        [1.0, 2.0, 0.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(unmatched)] + [
        (10, [1.0, 2.0], None),
        (11, [1.0, 2.0], None),
    ]
    rows += [(None, [1.0, 2.0], 1), (20, [1.0, 2.0], 1), (20, [1.0, 2.0], 1)]
    rows += [(21, [1e30, 2e30], 1), (22, [1.0, 2.0], 2)]
    assert collect_sorted_rows(
        near_duplicate_vectors(with_conflicting_columns(make_embeddings(spark, rows)))
    ) == [
        (None, 0, None, True),
        *[(n, 0, n, True) for n in range(12)],
        *[(20, 2, 20, True), (20, 2, 20, True), (21, 2, 20, False), (22, 0, 22, True)],
    ]


def test_handles_empty_input(spark):
    assert near_duplicate_vectors(make_embeddings(spark, [])).collect() == []
