import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from airledger.llm.kernels.strings import Strings
from airledger.llm.kernels.text_statistics import STATISTICS, text_statistics
from airledger.llm.quality import Gaussian, fit_quality, filter_by_quality, statistics
from tests.llm.corpus import (
    make_corpus_with_duplicates,
    make_documents,
    generate_text,
    with_conflicting_columns,
)


def make_training_examples(spark, rows):
    return spark.createDataFrame(rows, "text string, quality int").withColumn(
        "statistics", statistics()
    )


def score_corpus(spark, model):
    return [
        row[0]
        for row in make_documents(spark, make_corpus_with_duplicates())
        .select(model.score(statistics()))
        .collect()
    ]


def test_statistics_match_known_values_and_ignore_adjacent_texts():
    rows = text_statistics(
        Strings.of(pa.array(["Go", "Go Go 42!\nstop", None, "stop"]))
    )
    actual = dict(zip(STATISTICS, rows[1], strict=True))
    assert np.expm1([actual.pop("words"), actual.pop("word_length")]) == pytest.approx(
        [4, 11 / 4]
    )
    ratios = {
        "short_words": 3 / 4,
        "stutters": 1 / 4,
        "repeated_words": 1 / 4,
        "repeated_phrases": 0,
        "punctuation": 0,
    }
    ratios |= {
        "capitals": 2 / 14,
        "digits": 2 / 14,
        "symbols": 1 / 14,
        "line_breaks": 1 / 14,
    }
    assert {
        name: np.sin(value) ** 2 for name, value in actual.items()
    } == pytest.approx(ratios)
    assert not rows[2].any()


def test_log_density_from_cached_factor_matches_gaussian_formula():
    rng = np.random.default_rng(0)
    rows = rng.standard_normal((5, 3))
    covariance = np.cov(rng.standard_normal((3, 9)))
    distances = np.einsum("ij,jk,ik->i", rows - 1, np.linalg.inv(covariance), rows - 1)
    expected = np.log(0.25) - (np.linalg.slogdet(covariance)[1] + distances) / 2
    assert Gaussian.of(np.ones(3), covariance, 0.25).log_density(rows) == pytest.approx(
        expected
    )


def test_filter_keeps_only_high_quality_unseen_documents(spark):
    def make_labeled_texts(seeds):
        positives = [(generate_text(n, 40 + n), 1) for n in seeds]
        return positives + [
            (text.replace(" ", "## ") if len(text) % 2 else text[:9] * 30, 0)
            for text, _ in positives
        ]

    model = fit_quality(
        make_training_examples(
            spark, [*make_labeled_texts(range(60)), (None, None), ("stray", 7)]
        )
    )
    unseen_df = with_conflicting_columns(
        make_documents(
            spark,
            [(quality, text) for text, quality in make_labeled_texts(range(60, 90))],
        )
    )
    filtered_df = filter_by_quality(unseen_df, model, 0.3)
    assert filtered_df.columns == unseen_df.columns
    assert tuple(filtered_df.agg(F.count("*"), F.min("doc_id")).first()) == (30, 1)
    assert all(0 <= score <= 1 for score in score_corpus(spark, model))


@pytest.mark.parametrize(
    ("rows", "expected"), [([], 0.5), ([("a b", 1), ("a b", 1), (None, 1)], 0.8)]
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, rows, expected):
    assert np.allclose(
        score_corpus(spark, fit_quality(make_training_examples(spark, rows))), expected
    )
