"""Test the attention network and the quality classifier's predictions on unseen documents."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kerbside.llm.attention import GatedAttention
from kerbside.llm.quality import encode_passages, fit_quality_model
from kerbside.sources.tables import literal_df
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, random_text

LABELS_SCHEMA = {"doc_id": "bigint", "quality": "int"}
PASSAGE_WORDS = 16


def make_text(seed, passage_count, corrupt_index=None):
    """Generate synthetic text, corrupting the passage at ``corrupt_index`` if given."""
    passages = [
        random_text(seed * 100_000 + n, PASSAGE_WORDS) for n in range(passage_count)
    ]
    return "\n".join(
        p.upper().replace(" ", "$$ ") if n == corrupt_index else p
        for n, p in enumerate(passages)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(7)
    sizes = [rng.randint(1, 40) for _ in range(300)]
    rows = [
        (n, make_text(n, size, None if n % 3 else n % size))
        for n, size in enumerate(sizes)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(300)] + [
        (1, 1),
        (None, 0),
        (2, None),
        (999, 0),
    ]
    docs_df = make_documents_df(
        spark, [*rows, rows[0], (None, "no id"), (1, None)], clashing=True
    )
    return fit_quality_model(
        docs_df, literal_df(spark, LABELS_SCHEMA, labels), PASSAGE_WORDS
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(8)
    network = GatedAttention(5)
    network.weights["score"] += rng.normal(size=network.weights["score"].shape)
    bags = (rng.normal(size=(9, 5)), np.array([0, 1, 5, 9]))
    labels = np.array([1, 0, 0.5])

    def compute_loss():
        score = network.forward(*bags).score
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    for name, gradient in network.gradients(*bags, labels).items():
        loss_before = compute_loss()
        step = rng.normal(scale=1e-7, size=gradient.shape)
        network.weights[name] += step
        assert compute_loss() - loss_before == pytest.approx(
            np.sum(gradient * step), rel=1e-3
        )


def test_each_word_belongs_to_exactly_one_passage():
    features, offsets = encode_passages(
        pa.array(["", random_text(1, 16), random_text(2, 17), random_text(3, 99)]), 16
    )
    assert np.diff(offsets).tolist() == [1, 1, 2, 7]
    word_counts = np.rint(features[:, -1].astype(float) ** 2 * 16)
    assert np.add.reduceat(word_counts, offsets[:-1]).tolist() == [0, 16, 17, 99]


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["a b c d a b", "c d a", "a a", ""]
    unbatched_features = [encode_passages(pa.array([text]), 4)[0] for text in texts]
    assert np.array_equal(
        encode_passages(pa.array(texts), 4)[0], np.vstack(unbatched_features)
    )


def test_single_corrupt_passage_lowers_score_and_gets_highest_attention(spark, model):
    rows = [(n, make_text(1000 + n, 40, n if n < 40 else None)) for n in range(80)]
    for doc_id, assessment in (
        make_documents_df(spark, rows).select("doc_id", model.assess("text")).collect()
    ):
        assert (assessment.score < 0.3) == (doc_id < 40) and sum(
            assessment.attention
        ) == pytest.approx(1)
        assert doc_id >= 40 or np.argmax(assessment.attention) == doc_id


def test_edge_case_scores_depend_only_on_text(spark, model):
    texts = [*EDGE_CASE_TEXTS, random_text(1, 200_000)]
    docs_df = make_documents_df(
        spark, [*enumerate(texts), *((None, text) for text in texts)], clashing=True
    )
    predictions = model.classify(docs_df.withColumn("score", F.lit("own"))).collect()
    assert len(predictions) == 2 * len(
        {(row.text, round(row.score, 9)) for row in predictions}
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in predictions
    )
    support.assert_input_columns_preserved(predictions)


@pytest.mark.parametrize("bound", [{"max_documents": 0}, {"max_passages": 0}])
def test_empty_training_sample_gives_neutral_score(spark, bound):
    docs_df = make_documents_df(spark, [(1, "some words")])
    model = fit_quality_model(
        docs_df, literal_df(spark, LABELS_SCHEMA, [(1, 0)]), **bound
    )
    assert model.classify(docs_df).first()[2:] == (0.5, 1)


def test_oversized_documents_do_not_exclude_others_from_training_sample(spark):
    rows = [
        (n, make_text(n, 200 if n % 2 else 1, None if n % 4 else 0)) for n in range(40)
    ]
    labels_df = literal_df(
        spark, LABELS_SCHEMA, [(n, int(n % 4 > 0)) for n in range(40)]
    )
    docs_df = make_documents_df(spark, rows)
    model = fit_quality_model(docs_df, labels_df, PASSAGE_WORDS, max_passages=100)
    predictions = model.classify(docs_df).collect()
    assert {row.doc_id for row in predictions if not row.predicted} == set(
        range(0, 40, 4)
    )
