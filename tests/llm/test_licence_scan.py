import random

import pytest

from tallyhouse.llm.licence_scan import find_licences, select_rarest_words
from tallyhouse.llm.licence_templates import MENTIONS, TEMPLATES, Template, split_words
from tests.comparison import assert_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_df,
    make_docs_df,
    make_text,
    with_conflicting_columns,
)


def find_mention_positions(text):
    words = split_words(text or "")
    return [
        (mention.label, position)
        for mention in MENTIONS
        for phrase in [mention.words]
        for position in range(len(words))
        if words[position : position + len(phrase)] == phrase
    ]


def scan_licence_labels(spark, texts):
    matches = find_licences(make_docs_df(spark, texts)).collect()
    return [
        {row.label for row in matches if row.doc_id == doc_id}
        for doc_id in range(len(texts))
    ]


def test_mention_positions_match_brute_force_search(spark):
    fragments = [
        "under the",
        "MIT",
        "license",
        "Apache License,",
        "version 2",
        "CC",
        "by-nc",
        "é",
    ]
    rng = random.Random(0)
    texts = [rng.choice(" \n_").join(rng.choices(fragments, k=60)) for _ in range(200)]
    expected = [
        (doc_id, *hit)
        for doc_id, text in enumerate(texts)
        for hit in find_mention_positions(text)
    ]
    assert {label for _, label, _ in expected} == {"mit", "apache-2", "cc-by-nc"}
    result_df = find_licences(make_docs_df(spark, texts), templates=MENTIONS)
    assert_rows(result_df.select("doc_id", "label", "position"), expected)


def test_each_template_text_matches_only_its_own_label(spark):
    texts = [
        f"{make_text(30, 1)}\n# {template.text}.\n{make_text(30, 2)}"
        for template in TEMPLATES
    ]
    assert scan_licence_labels(spark, texts) == [
        {template.label} for template in TEMPLATES
    ]


def test_fuzzy_notice_match_requires_exact_key_phrases(spark):
    notice = (
        "Redistribution and use in source and binary forms of this fine program, with or without "
        "changes, are permitted provided that the following conditions are met"
    )
    texts = [
        notice,
        notice.replace("are permitted", "are not permitted"),
        notice.replace("program", make_text(20, 0)),
        "Redistribution and use in source and binary forms are permitted",
        "licensed under the GNU General Public License, version 3.",
    ]
    assert scan_licence_labels(spark, texts) == [
        {"bsd"},
        set(),
        set(),
        set(),
        {"gpl-3"},
    ]
    assert find_licences(make_docs_df(spark, [notice])).first().score == 18 / 19


def test_selects_highest_idf_words_for_indexing():
    template = Template("some", "[under the rare seal] of [the common law]")
    doc_frequencies = {
        "under": 50,
        "the": 99,
        "rare": 1,
        "seal": 3,
        "common": 40,
        "law": 2,
    }
    assert select_rarest_words(template, doc_frequencies) == [(2, "rare"), (3, "seal")]
    with pytest.raises(ValueError, match="key phrases"):
        Template("none", "nothing is mandatory")


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    rows = [(0, text) for text in EDGE_CASE_TEXTS] + [(None, "cc by nc")] * 2
    rows += [
        (1, "word " * 200_000 + "CC BY-NC"),
        (1, "cc by ncé"),
        (2, "cc by nc " * 5000),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, rows, DOCS_SCHEMA), "words", "label", "score"
    )
    result_df = (
        find_licences(docs_df)
        .groupBy("doc_id")
        .agg({"position": "max", "label": "count"})
    )
    result_df = result_df.select("doc_id", "max(position)", "count(label)")
    assert_rows(result_df, [(None, 0, 1), (1, 200_000, 1), (2, 14_997, 5000)])
    assert find_licences(docs_df.limit(0)).collect() == []
