from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyhouse.llm import fingerprints
from tallyhouse.llm.fingerprints import (
    signature_to_hex,
    compute_fingerprints,
    estimate_similarity,
    term_counts,
    compute_weighted_signatures,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    edit,
    make_df,
    make_docs_df,
    make_text,
    with_conflicting_columns,
)


def generalised_jaccard(left: dict, right: dict) -> float:
    left, right = Counter(left), Counter(right)
    return (left & right).total() / (left | right).total()


def compute_signatures(spark, texts):
    return dict(compute_fingerprints(make_docs_df(spark, texts)).collect())


def test_collision_rate_estimates_generalised_jaccard_of_word_counts(spark):
    originals = [make_text(100, i) + " again" * (i % 40) for i in range(200)]
    edited = [edit(text, i // 2, i) for i, text in enumerate(originals)]
    signatures = compute_signatures(spark, originals + edited)
    errors = [
        np.mean(np.equal(signatures[i], signatures[i + 200]))
        - generalised_jaccard(*(Counter(text.split()) for text in pair))
        for i, pair in enumerate(zip(originals, edited, strict=True))
    ]
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.5 / 64**0.5


@pytest.mark.parametrize("factor", [0.1, 0.5, 1.25, 3.0])
def test_collision_rate_matches_weight_ratio_for_identical_terms(spark, factor):
    rows = [
        (
            2 * pair + side,
            [(f"{pair} {i}", weight * scale) for i, weight in enumerate(weights)],
        )
        for pair, weights in enumerate(
            np.random.default_rng(0).lognormal(size=(150, 6)).tolist()
        )
        for side, scale in enumerate((1.0, factor))
    ]
    df = make_df(
        spark, rows, "id int, terms array<struct<term: string, weight: double>>"
    )
    signatures = dict(compute_weighted_signatures(df, [df.id], df.terms).collect())
    collision_rate = np.mean(
        [
            np.equal(signatures[2 * pair], signatures[2 * pair + 1])
            for pair in range(150)
        ]
    )
    assert collision_rate == pytest.approx(min(factor, 1 / factor), abs=0.02)


def test_term_pruning_does_not_change_signatures(spark, monkeypatch):
    texts = [
        make_text(10**exponent, seed) for exponent in range(5) for seed in range(4)
    ]
    pruned_signatures = compute_signatures(spark, texts)
    monkeypatch.setattr(fingerprints, "_REACH", 1e12)
    assert compute_signatures(spark, texts) == pruned_signatures


def test_term_counts_ignore_case_and_order(spark):
    counts_df = make_docs_df(spark, ["b A é a\nÉ a"]).select(
        term_counts(col("text"))["weight"]
    )
    assert sorted(counts_df.first()[0]) == [1, 2, 3]


def test_null_and_blank_texts_match_only_each_other(spark):
    signatures = compute_signatures(spark, EDGE_CASE_TEXTS)
    assert signatures[0] == signatures[1] == signatures[2]
    assert not any(
        set(signatures[0]) & set(signatures[doc_id])
        for doc_id in range(3, len(EDGE_CASE_TEXTS))
    )


def test_handles_null_and_duplicate_ids_conflicting_columns_and_empty_input(spark):
    rows = [(None, "a b"), (1, "a b"), (1, "a b"), (1, "c")]
    docs_df = with_conflicting_columns(
        make_df(spark, rows, DOCS_SCHEMA), "term", "key", "signature"
    )
    results = compute_fingerprints(docs_df, samples=4).collect()
    assert Counter(row.doc_id for row in results) == {None: 1, 1: 2}
    assert len({tuple(row.signature) for row in results}) == 2
    assert compute_fingerprints(docs_df.limit(0), samples=4).collect() == []


def test_similarity_estimate_and_hex_encoding(spark):
    df = make_df(spark, [([1, -1, 3, 4], [1, -1, 4, 3])], "a array<int>, b array<int>")
    actual = df.select(estimate_similarity(df.a, df.b), signature_to_hex(df.a)).first()
    assert tuple(actual) == (0.5, "00000001FFFFFFFF0000000300000004")
