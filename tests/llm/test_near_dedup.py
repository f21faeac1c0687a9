import re

import numpy as np
import pytest

from tallyhouse.llm import near_dedup
from tallyhouse.llm.coordinate_index import (
    CoordinateIndex,
    SimilarityConfig,
    link_block,
)
from tallyhouse.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tests.comparison import assert_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    NO_BROADCAST_SETTINGS,
    EDGE_CASE_TEXTS,
    edit,
    make_df,
    make_words,
    make_docs_df,
    make_text,
    brute_force_components,
    with_conflicting_columns,
)
from tests.plan_shapes import settings


def shingle_set(text):
    words = re.findall(rb"\S+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def expected_groups(texts):
    shingles = dict(enumerate(map(shingle_set, texts)))
    roots = brute_force_components(shingles, 75)
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def make_near_duplicate_texts():
    """Build variants with and without their base text, sliding windows and shared boilerplate."""
    original = make_text(120, "one")
    omitted_base = make_text(90, "two")
    words = make_words(400, "chain")
    return [
        *(edit(original, i % 9, i) for i in range(90)),
        *(edit(omitted_base, 1 + i % 3, i) for i in range(60)),
        *(" ".join(words[start : start + 80]) for start in range(0, 160, 8)),
        *(f"{make_text(60, 'footer')} {make_text(i, i)}" for i in range(2, 40)),
        *(f"{edit(original, 5, 'side')} {make_text(i, i)}" for i in range(0, 40, 4)),
        *(make_text(50, i) for i in range(20)),
        *EDGE_CASE_TEXTS,
    ]


def test_groups_match_brute_force(spark):
    texts = make_near_duplicate_texts()
    assert_rows(
        find_near_duplicate_groups(make_docs_df(spark, texts)), expected_groups(texts)
    )


def test_small_blocks_bound_task_size_and_preserve_groups(spark, monkeypatch):
    def link_block_with_limit(block, similarity):
        if block.num_rows > 40:
            raise MemoryError(f"a task got {block.num_rows} documents")
        return link_block(block, similarity)

    monkeypatch.setattr(near_dedup, "link_block", link_block_with_limit)
    texts = make_near_duplicate_texts()
    with settings(spark, NO_BROADCAST_SETTINGS):
        groups = find_near_duplicate_groups(
            make_docs_df(spark, texts), block_hashes=2000
        )
    assert_rows(groups, expected_groups(texts))


def test_threshold_is_exact_and_only_ascii_case_and_whitespace_are_ignored(spark):
    words = [f"w{i}" for i in range(204)]
    texts = [
        " ".join(words[:104]),
        " ".join(words[:79]),
        " ".join(words[100:]),
        " ".join(words[126:]),
        "Two\tWORDS",
        "two \x0b words\n",
        "two words",
        "É",
        "é",
    ]
    groups = find_near_duplicate_groups(make_docs_df(spark, texts))
    assert_rows(groups, expected_groups(texts))
    assert [row.component_id for row in sorted(groups.collect())] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
    ]


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    short_text = make_text(30, 1)
    long_text = make_text(30_000, 2)
    rows = [
        (None, short_text),
        (7, short_text),
        (7, short_text),
        (7, long_text),
        (8, long_text + " end"),
        (9, None),
        (9, None),
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows, DOCS_SCHEMA), "size", "root", "kept"
    )
    assert_rows(
        find_near_duplicate_groups(docs).drop("n_shingles"),
        [(None, 7, False), *[(7, 7, True)] * 3, (8, 7, False), *[(9, 9, True)] * 2],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(7, short_text), (7, long_text), (9, None)],
    )


def test_empty_input_returns_no_groups(spark):
    groups = find_near_duplicate_groups(make_docs_df(spark, []))
    assert groups.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert groups.isEmpty()


@pytest.mark.parametrize("least", [1, 5, 9, 16])
def test_prefix_filtering_matches_brute_force(least):
    signatures = np.random.default_rng(least).geometric(0.6, (200, 16))
    index = CoordinateIndex(signatures)
    for doc_index in range(0, 200, 7):
        expected = np.flatnonzero(
            (signatures == signatures[doc_index]).sum(axis=1) >= least
        )
        assert (
            index.matches(doc_index, least, np.ones(200, bool)).tolist()
            == expected.tolist()
        )


def test_min_matches_is_derived_from_false_negative_rate():
    assert SimilarityConfig().min_matches == 71
    assert SimilarityConfig(percent=100).min_matches == 128
    with pytest.raises(ValueError, match="too few coordinates"):
        SimilarityConfig(percent=10, coordinates=8)
