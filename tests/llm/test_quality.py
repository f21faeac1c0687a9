import numpy as np
import pytest

from tallyhouse.llm.attention import Bags, GatedAttention
from tallyhouse.llm.passages import PASSAGE_BYTES
from tallyhouse.llm.quality import drop_low_quality, fit_quality_model, with_quality
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_df,
    make_words,
    make_docs_df,
    make_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def make_low_quality_text(seed):
    # Synthetic spam for the test.
    return "$$$ ".join(make_words(80, seed)).upper()


def document(number):
    """Build a six-part document, replacing one part with spam when ``number`` is even."""
    parts = [make_text(100, (number, part)) for part in range(6)]
    if number % 2 == 0:
        parts[number // 2 % 6] = make_low_quality_text(number)
    return " ".join(parts)


@pytest.fixture(scope="module")
def docs(spark):
    return make_docs_df(spark, map(document, range(300)))


@pytest.fixture(scope="module")
def labels(spark):
    return make_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(200)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(docs, labels):
    return fit_quality_model(docs, labels)


def test_drops_held_out_documents_with_one_low_quality_section(docs, model):
    filtered_df = drop_low_quality(docs.filter("doc_id >= 200"), model)
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(201, 300, 2)
    )


def test_attention_locates_low_quality_passage_without_passage_labels(spark, model):
    text = f"{make_text(2000, 'before')} {make_low_quality_text('end')}"
    attention = with_quality(make_docs_df(spark, [text]), model).first().attention
    assert len(attention) == -(-len(text.encode()) // PASSAGE_BYTES)
    assert sum(attention) == pytest.approx(1) and sum(attention[-2:]) > 0.5


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [param.shape for param in GatedAttention.untrained(3, rng)]
    network = GatedAttention(*(rng.normal(0, 0.4, shape) for shape in shapes))
    bags = Bags(rng.normal(size=(9, 3)), np.array([0, 1, 5, 9]))
    labels = np.array([1, 0, 1])

    def compute_loss():
        encoded = network.encode(bags.features)
        scores = network.score(
            encoded, network.attend(encoded, bags.offsets), bags.offsets
        )
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for param, grad in zip(network, network.gradient(bags, labels), strict=True):
        delta = rng.normal(0, 1e-7, param.shape)
        loss_before = compute_loss()
        param += delta
        assert compute_loss() - loss_before == pytest.approx(
            (grad * delta).sum(), rel=1e-3
        )


def test_fit_is_unaffected_by_partitioning_and_invalid_or_duplicate_labels(
    spark, docs, labels, model
):
    extra_labels = make_df(
        spark, [(None, 1), (250, None), (251, 7), (999, 0), (0, 0)], LABELS_SCHEMA
    )
    refitted_model = fit_quality_model(docs.repartition(3), labels.union(extra_labels))
    assert np.allclose(refitted_model.network.encoder, model.network.encoder)


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    rows = [(None, text) for text in EDGE_CASE_TEXTS * 2]
    edge_case_df = with_conflicting_columns(
        make_df(spark, rows, DOCS_SCHEMA), "score", "label"
    )
    scores = [row.score for row in with_quality(edge_case_df, model).collect()]
    assert all(0 <= score <= 1 for score in scores) and scores[0] == pytest.approx(
        scores[1]
    )
    assert scores[: len(EDGE_CASE_TEXTS)] == pytest.approx(
        scores[len(EDGE_CASE_TEXTS) :]
    )
    assert (
        drop_low_quality(edge_case_df, model, threshold=0).collect()
        == edge_case_df.collect()
    )
    assert with_quality(edge_case_df.limit(0), model).collect() == []


@pytest.mark.parametrize(("chosen", "score"), [("false", 0.5), ("quality = 1", 1)])
def test_empty_or_positive_only_labels_reject_nothing(docs, labels, chosen, score):
    model = fit_quality_model(docs, labels.filter(chosen), sample_documents=20)
    scores = [
        row.score
        for row in with_quality(docs.filter("doc_id % 2 = 1"), model).collect()
    ]
    assert scores == pytest.approx([score] * 150, abs=0.05)
