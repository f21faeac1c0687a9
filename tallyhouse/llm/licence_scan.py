"""Detect licence notices with a positional index of rare words, using only DataFrame functions.

1. The first scan computes the document frequency of each licence word. For each template, the
   highest-IDF words in its rarest key phrase are indexed with their positions.
2. The second scan joins the documents' words to the index. Each hit implies a start position for
   the template, and a position on which all its postings agree is a candidate.
3. A candidate is confirmed if every key phrase appears verbatim near its expected position, and
   enough of the template's other words appear nearby.

The postings come from a mandatory phrase, so the frequencies affect performance but not results.
"""

import json
from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    broadcast,
    col,
    explode,
    forall,
    from_json,
    get,
    greatest,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    size,
    transform,
    translate,
    when,
)

from tallyhouse.llm.licence_templates import TEMPLATES, WORD_PATTERN, Template
from tallyhouse.llm.rows import document_key, clean_text

_POSTINGS_PER_TEMPLATE = 2
_INDEX_TYPE = "array<struct<word: string, template: int, offset: int>>"
_DETAILS_TYPE = (
    "array<struct<template: int, label: string, postings: int, expected: array<string>, "
    "phrases: array<struct<offset: int, words: array<string>>>>>"
)


def tokenize_licence_text(text: Column) -> Column:
    """Split a text into words for the licence scan, preserving case."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def _ascii_lower(word: Column) -> Column:
    """Lowercase only A-Z. ``translate`` is slow, so it is used only for words that need it."""
    is_ascii = F.length(word) == octet_length(word)
    translated = translate(word, ascii_uppercase, ascii_lowercase)
    return (
        when(is_ascii, lower(word))
        .when(word.rlike("[A-Z]"), translated)
        .otherwise(word)
    )


def find_licences(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    templates: Sequence[Template] = TEMPLATES,
    slack: int = 8,
    min_score: float = 0.7,
) -> DataFrame:
    """Return one row per notice, with the id, ``label``, ``template``, ``position`` and ``score``.

    ``template`` is an index into ``templates``, and ``position`` is the zero-based word offset of
    the first key phrase. A key phrase may be up to ``slack`` words from its expected position.
    ``score`` is the fraction of the template's distinct words found, and must be at least
    ``min_score``. Null or empty text has no notices. Rows are deduplicated on id and text
    together, and ids may be null.
    """
    key = document_key(id_column, text_column)
    words = tokenize_licence_text(clean_text(text_column))
    texts = docs.select(key.alias("doc"), words.alias("words"))
    index, details = _build_template_index(texts, templates)

    hits = (
        texts.select("doc", "words", posexplode_outer("words").alias("at", "word"))
        .withColumn("word", _ascii_lower(col("word")))
        .join(broadcast(index), "word")
        .join(broadcast(details), "template")
        .withColumn("start", col("at") - col("offset"))
        .withColumn("first", greatest(col("start") - slack, lit(0)))
    )
    length = col("start") + size("expected") + slack - col("first")
    # Avoid higher-order functions before this groupBy: they would copy all words for every hit.
    nearby = F.slice("words", col("first") + 1, length).alias("nearby")
    hit_counts = hits.groupBy("doc", "template", "start", "first", nearby).count()
    candidates = (
        hit_counts.join(broadcast(details), "template")
        .filter("count >= postings")
        .withColumn("nearby", transform("nearby", _ascii_lower))
    )

    shifts = array(*map(lit, sorted(range(-slack, slack + 1), key=abs)))

    def find_nearest_match(phrase: Column) -> Column:
        def matches_at(pos: Column) -> Column:
            actual_words = F.slice("nearby", pos - col("first") + 1, size(phrase.words))
            return when(pos >= col("first"), actual_words == phrase.words)

        positions = transform(
            shifts, lambda shift: col("start") + phrase.offset + shift
        )
        return get(F.filter(positions, matches_at), 0)

    score = size(array_intersect("expected", "nearby")) / size(
        array_distinct("expected")
    )
    scored = candidates.withColumns(
        {"places": transform("phrases", find_nearest_match), "score": score}
    )
    has_phrases = forall("places", lambda pos: pos.isNotNull())
    return (
        scored.filter(has_phrases & (col("score") >= min_score))
        .groupBy(
            "doc", "label", "template", col("places")[0].cast("long").alias("position")
        )
        .agg(F.max("score").alias("score"))
        .select(
            col("doc.id").alias(id_column), "label", "template", "position", "score"
        )
    )


def _build_template_index(
    texts: DataFrame, templates: Sequence[Template]
) -> tuple[DataFrame, DataFrame]:
    """Build the postings and template details tables, whose sizes depend only on ``templates``."""
    vocabulary = sorted({word for template in templates for word in template.words})
    matched = array_intersect(
        transform("words", _ascii_lower), _typed_literal(vocabulary, "array<string>")
    )
    counts = texts.select(explode(matched).alias("word")).groupBy("word").count()
    doc_freqs = dict(counts.collect())

    index, details = [], []
    for template_id, template in enumerate(templates):
        postings = select_rarest_words(template, doc_freqs)
        index += [
            {"word": word, "template": template_id, "offset": pos}
            for pos, word in postings
        ]
        details.append(
            {
                "template": template_id,
                "label": template.label,
                "postings": len(postings),
                "expected": template.words,
                "phrases": [
                    {"offset": pos, "words": words} for pos, words in template.phrases
                ],
            }
        )
    inline = texts.sparkSession.tvf.inline
    return inline(_typed_literal(index, _INDEX_TYPE)), inline(
        _typed_literal(details, _DETAILS_TYPE)
    )


def select_rarest_words(
    template: Template, doc_freqs: Mapping[str, int]
) -> list[tuple[int, str]]:
    """Return (position, word) postings for the highest-IDF words in the rarest key phrase."""

    def select_postings(start: int, words: list[str]) -> list[tuple[int, int, str]]:
        word_freqs = (
            (doc_freqs.get(word, 0), pos, word) for pos, word in enumerate(words, start)
        )
        return sorted(word_freqs)[:_POSTINGS_PER_TEMPLATE]

    candidates = (select_postings(*phrase) for phrase in template.phrases)
    best = min(candidates, key=lambda postings: max(postings)[0])
    return [(pos, word) for _, pos, word in best]


def _typed_literal(value: list, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)
