import os
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from tallyhouse.llm.batches import texts_to_buffers
from tallyhouse.llm.tokenization import load_tokenizer, with_decoded, with_tokens
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_df,
    make_text,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t \x1c\x85'sStremvld!1é😀́",
    "  ",
    "aaa",
    "'ll",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def assert_matches_reference_tokenizer(tokenizer, reference, texts):
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert tokenizer.decode(ids).to_pylist() == texts


@settings(max_examples=400, deadline=None)
@given(
    strategies.lists(
        strategies.text()
        | strategies.lists(strategies.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
    )
)
def test_token_ids_match_reference_tokenizer(tokenizer, library, texts):
    assert_matches_reference_tokenizer(tokenizer, library, texts)


def test_matches_reference_tokenizer_across_unicode_scripts(tokenizer, library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000, 3),
        *range(0x34000, 0x110000, 997),
    ]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert_matches_reference_tokenizer(tokenizer, library, [text])


def test_handles_very_long_texts_with_and_without_spaces(tokenizer, library):
    long_text = make_text(350_000, "book")
    texts = [
        "first",
        long_text,
        "=" * 100_001,
        "ab" * 50_000,
        long_text[:50_000].replace(" ", ""),
        " " * 99,
    ]
    assert_matches_reference_tokenizer(tokenizer, library, texts)


def test_splits_words_at_byte_pairs_absent_from_all_tokens(tokenizer):
    word = "привет".encode()
    boundaries = tokenizer.fragment_edges(*texts_to_buffers(pa.array([word]))).tolist()
    vocab_pairs = {
        pair for token in tokenizer.tokens.to_pylist() for pair in pairwise(token)
    }
    split_offsets = [
        i for i, pair in enumerate(pairwise(word), start=1) if pair not in vocab_pairs
    ]
    assert split_offsets and boundaries == [0, *split_offsets, len(word)]


def test_handles_edge_case_rows_and_conflicting_columns(spark, tokenizer, library):
    rows = [(None, text) for text in EDGE_CASE_TEXTS * 2]
    docs = with_conflicting_columns(
        make_df(spark, rows, DOCS_SCHEMA), "token_ids", "decoded"
    )
    expected = [(library.encode(text or "").ids, text or "") for _, text in rows]
    single_pass_df = with_tokens(docs, tokenizer, round_trip=True)
    for result in (
        single_pass_df,
        with_decoded(with_tokens(docs, tokenizer), tokenizer),
    ):
        assert result.columns == docs.columns
        assert [(row.token_ids, row.decoded) for row in result.collect()] == expected
    assert with_tokens(docs.limit(0), tokenizer).collect() == []


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, tokenizer, library):
    id_lists = [[127], [172, 253, 64], [50256, 60000, 15496], [*range(94, 256)], []]
    df = make_df(
        spark, [(ids,) for ids in [*id_lists, None, [None, -1, 64]]], "ids array<int>"
    )
    result = [row.decoded for row in with_decoded(df, tokenizer, "ids").collect()]
    assert result == [
        *library.decode_batch(id_lists, skip_special_tokens=False),
        "",
        "a",
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer("word_bpe_49k.json")
