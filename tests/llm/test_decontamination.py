import re

import pytest

from tallyhouse.llm.containment_index import ContainmentRule
from tallyhouse.llm.decontamination import drop_contaminated, with_contamination
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    edit,
    make_df,
    make_docs_df,
    make_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def expected_hits(text, items):
    def make_shingles(tokens, width):
        return {
            tuple(tokens[start : start + width])
            for start in range(len(tokens) - width + 1)
        }

    words = re.findall(r"\w+", text.lower())
    doc_shingles = {width: make_shingles(words, width) for width in range(1, 6)}
    for item_id, item in enumerate(items):
        width = min(len(item.split()), 5)
        item_shingles = make_shingles(item.split(), width)
        if (
            containment := len(item_shingles & doc_shingles[width]) / len(item_shingles)
        ) >= 0.75:
            yield item_id, containment


@pytest.mark.parametrize("block_bytes", [1 << 25, 30_000])
def test_hits_match_brute_force_search(spark, block_bytes):
    items = [make_text(length, length) for length in (*range(2, 60), 150, 700)]
    texts = [
        f"{make_text(37 * item_id, 'before')} {edit(item, num_edits, item_id)} {make_text(200, item_id + 0.5)}"
        for item_id, item in enumerate(items)
        for num_edits in range(3)
    ]
    benchmark_df = make_df(spark, list(enumerate(items)), ITEMS_SCHEMA)
    results = with_contamination(
        make_docs_df(spark, texts), benchmark_df, block_bytes=block_bytes
    ).collect()
    assert len(results) == len(texts) and len(items) < sum(
        len(row.contained) for row in results
    )
    for row in results:
        assert list(map(tuple, row.contained)) == list(expected_hits(row.text, items))


def test_detects_items_reformatted_split_or_at_end_of_long_document(spark):
    words = make_text(60, "item").split()
    long_text = make_text(200_000, "book")
    texts = [
        ",\n".join(words).upper(),
        f"{' '.join(words[30:])} {long_text} {' '.join(words[:30])}",
        f"{long_text} {' '.join(words)}",
        f"{long_text} {' '.join(words[:30])}",
    ]
    benchmark_df = make_df(spark, [(1, " ".join(words))], ITEMS_SCHEMA)
    clean_df = drop_contaminated(make_docs_df(spark, texts), benchmark_df)
    assert [row.doc_id for row in clean_df.collect()] == [3]


def test_handles_edge_case_inputs_and_conflicting_columns(spark):
    rows = [
        *((None, text) for text in EDGE_CASE_TEXTS),
        (1, "so, be it!"),
        (1, "so, be it!"),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, rows, DOCS_SCHEMA), "contained", "item_id"
    )
    items = [(1, None), (2, "?!"), (None, "So be"), (3, "be it"), (3, "be it")]
    benchmark_df = make_df(spark, items, ITEMS_SCHEMA)
    results = with_contamination(docs_df, benchmark_df).collect()
    matched_item_ids = [[hit.item for hit in row.contained] for row in results]
    assert matched_item_ids == [[]] * len(EDGE_CASE_TEXTS) + [[None, 3]] * 2
    assert drop_contaminated(docs_df, benchmark_df).collect() == docs_df.collect()[:-2]
    assert drop_contaminated(
        docs_df, benchmark_df, rule=ContainmentRule(min_words=3)
    ).count() == len(rows)


def test_handles_empty_inputs(spark):
    docs_df = make_docs_df(spark, ["a b"])
    benchmark_df = make_df(spark, [(1, "a b")], ITEMS_SCHEMA)
    assert (
        drop_contaminated(docs_df, benchmark_df.limit(0)).collect() == docs_df.collect()
    )
    assert with_contamination(docs_df.limit(0), benchmark_df).collect() == []
