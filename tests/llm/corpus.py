"""Synthetic text generators and reference implementations for the operator tests."""

import random
from itertools import combinations

import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [None, "", " \t\r\n", "x", "é😀 中文\x00", "a" * 300_000]
# Disable automatic broadcasts so small tables use the same join strategies as large ones.
NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouäé"
]


def make_words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def make_text(count: int, seed: object) -> str:
    return " ".join(make_words(count, seed))


def edit(text: str, num_edits: int, seed: object) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    positions = random.Random(str(seed)).sample(range(len(words)), num_edits)
    for position, word in zip(
        positions, make_words(num_edits, ("edit", seed)), strict=True
    ):
        words[position] = word
    return " ".join(words)


def make_df(spark, rows, schema: str):
    """Build a DataFrame of up to two partitions, using Arrow so reads need no Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        2
    )


def make_docs_df(spark, texts):
    return make_df(spark, enumerate(texts), DOCS_SCHEMA)


def with_conflicting_columns(df, *names: str):
    """Add columns whose names collide with an operator's internal columns or need quoting."""
    return df.select(
        "*", *(lit("extra").alias(name) for name in (*names, "row", "doc", "a.b"))
    )


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def brute_force_components(sets: dict, threshold_percent: int) -> dict:
    """Map each key to its connected component's smallest key, by all-pairs Jaccard similarity."""
    roots = {key: key for key in sets}
    for (left_key, left), (right_key, right) in combinations(sets.items(), 2):
        if left and 100 * len(left & right) >= threshold_percent * len(left | right):
            min_root, max_root = sorted((roots[left_key], roots[right_key]))
            if min_root != max_root:
                roots = {
                    key: min_root if root == max_root else root
                    for key, root in roots.items()
                }
    return roots
