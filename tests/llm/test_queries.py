"""Test the operators on the sample corpus with their production settings."""

import hashlib
import os
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import duckdb_sql, queries
from tallyhouse.llm.licence_templates import split_words
from tests.comparison import query_duckdb, assert_matches_sql, assert_rows
from tests.llm.corpus import make_df
from tests.llm.test_licence_scan import find_mention_positions
from tests.llm.test_sharding import assert_contiguous_ranges

NULL_AND_DUPLICATE_ID_ROWS = [
    (None, "under the MIT license"),
    (1, "cc by nc"),
    (1, "plain words"),
    (2, "now CC BY-NC"),
    (2, "now CC BY-NC"),
    (3, None),
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_dir):
    return dict(
        query_duckdb(sample_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id")
    )


@pytest.fixture(scope="module")
def unkeyed_dir(spark, tmp_path_factory):
    """Write a corpus with a null ID, an ID shared by two texts, a duplicate row and a null text."""
    corpus_dir = tmp_path_factory.mktemp("unkeyed")
    documents = [(*row, None, "web") for row in NULL_AND_DUPLICATE_ID_ROWS]
    tables = {
        "documents": (
            documents,
            "doc_id long, text string, lang string, source string",
        ),
        "labels": ([(1, 1), (2, 0), (None, 1), (3, None)], "doc_id long, quality int"),
        "benchmark": ([(1, "plain words"), (None, None)], "item_id long, text string"),
    }
    for name, table in tables.items():
        make_df(spark, *table).write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_licence_labels_are_assigned_per_text_not_per_id(spark, unkeyed_dir):
    assert_rows(
        queries.licence_labels(spark, unkeyed_dir).select(
            "doc_id", "n_words", "n_base", "labels"
        ),
        [
            (None, 4, 1, "mit"),
            (1, 3, 1, "cc-by-nc"),
            (1, 2, 0, ""),
            (2, 4, 1, "cc-by-nc"),
            (2, 4, 1, "cc-by-nc"),
            (3, 0, 0, ""),
        ],
    )


@pytest.mark.parametrize(
    "query", [queries.near_duplicates, queries.benchmark_contamination]
)
def test_query_matches_brute_force_sql(spark, sample_dir, query):
    reference_sql = getattr(duckdb_sql, query.__name__.upper())
    assert_matches_sql(query(spark, sample_dir), reference_sql, sample_dir)


def test_held_out_recall_is_high_for_both_classes(spark, sample_dir, texts):
    labels = dict(query_duckdb(sample_dir, "SELECT doc_id, quality FROM labels"))
    result = queries.quality_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in result) == list(texts)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in result
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in result
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_token_digests_match_reference_tokenizer(spark, sample_dir, texts):
    reference = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    encoded = zip(
        texts.items(), reference.encode_batch(list(texts.values())), strict=True
    )
    expected = [
        (doc_id, len(tokens.ids), sha256(",".join(map(str, tokens.ids))), sha256(text))
        for (doc_id, text), tokens in encoded
    ]
    assert_rows(queries.token_digests(spark, sample_dir), expected)


def test_all_documents_are_in_forty_equal_shards(spark, sample_dir, texts):
    result = queries.hilbert_shards(spark, sample_dir).collect()
    assert Counter(row.shard for row in result) == dict.fromkeys(
        range(40), len(texts) // 40
    )
    assert sorted(row[:3] for row in result) == [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert_contiguous_ranges(result)


def test_licence_mentions_match_naive_search(spark, sample_dir, texts):
    def build_expected_row(doc_id, text):
        mentions = find_mention_positions(text)
        positions = [pos for _, pos in mentions]
        labels = ",".join(sorted(dict(mentions)))
        bounds = min(positions, default=None), max(positions, default=None)
        return doc_id, len(split_words(text)), len(positions), *bounds, labels

    result = queries.licence_labels(spark, sample_dir)
    assert_rows(
        result.drop("labels", "score"),
        [build_expected_row(*row) for row in texts.items()],
    )
    gpl_doc_ids = {
        doc_id
        for doc_id, text in texts.items()
        if "General Public License, version 3" in text
    }
    assert {
        row.doc_id for row in result.filter("labels LIKE '%gpl-3%'").collect()
    } == gpl_doc_ids


def test_line_dedup_removes_duplicates_and_keeps_most_distinct_lines(
    spark, sample_dir, texts
):
    result = queries.deduplicated_lines(spark, sample_dir).collect()
    line_counts = Counter(
        line.strip() for row in result for line in row.text.split("\n") if line.strip()
    )
    distinct = {line.strip() for text in texts.values() for line in text.split("\n")}
    assert set(line_counts.values()) == {1} and 0.95 * len(distinct) < len(
        line_counts
    ) < len(distinct)
