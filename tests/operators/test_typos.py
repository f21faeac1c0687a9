import itertools
import random
import re
import string

from tallyhouse.operators.typos import find_typo_candidates
from tests.comparison import assert_rows
from tests.plan_shapes import final_plan, measure_shuffle_bytes

LABELS_SCHEMA = "field string, label string, label_rows long"


def is_one_edit_apart(left, right):
    shorter, longer = sorted([left, right], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_candidates_match_brute_force_comparison(spark):
    words = [
        "".join(chars)
        for size in (3, 4, 5)
        for chars in itertools.product("ab😀", repeat=size)
    ]
    rows = [(("name", None)[i % 2], label, 1 + i % 7) for i, label in enumerate(words)]
    expected = []
    for field, label, count in rows:
        neighbours = sorted(
            (-n, other)
            for other_field, other, n in rows
            if other_field == field and is_one_edit_apart(label, other)
        )
        if neighbours and -neighbours[0][0] > count:
            expected.append(
                (
                    field,
                    label,
                    count,
                    neighbours[0][1],
                    -neighbours[0][0],
                    len(neighbours),
                )
            )
    assert_rows(
        find_typo_candidates(spark.createDataFrame(rows, LABELS_SCHEMA), ["field"]),
        expected,
    )


def test_neither_labels_nor_patterns_are_broadcast(spark):
    labels = spark.createDataFrame(
        [("name", "hello", 2), ("name", "hallo", 1)], LABELS_SCHEMA
    )
    plan = final_plan(find_typo_candidates(labels, ["field"]))
    assert set(re.findall(r"BroadcastHashJoin \[([^#]+)#", plan)) == {"_slice"}


def test_single_edit_is_found_exactly_once_at_any_position(spark):
    rows, expected = [], []
    for size in range(1, 14):
        word = "ab\n😀😀 aaaaa.b"[:size]
        edits = itertools.product(range(size + 1), ("", "a", " ", "😀"), (0, 1))
        typos = {
            word[:i] + inserted + word[i + num_deleted :]
            for i, inserted, num_deleted in edits
        } - {word, ""}
        rows += [(word, word, 2), *[(word, typo, 1) for typo in typos]]
        for typo in typos:
            neighbour_count = 1 + sum(is_one_edit_apart(typo, other) for other in typos)
            expected.append((word, typo, 1, word, 2, neighbour_count))
    assert_rows(
        find_typo_candidates(spark.createDataFrame(rows, LABELS_SCHEMA), ["field"]),
        expected,
    )


def test_ignores_null_and_empty_labels_and_treats_null_counts_as_neighbours_only(spark):
    counts = {None: 9, "": 5, "a": 1, "b": None, "c": 0}
    labels = spark.createDataFrame(
        [(None, *item) for item in counts.items()], LABELS_SCHEMA
    )
    assert_rows(find_typo_candidates(labels, ["field"]), [(None, "c", 0, "a", 1, 2)])
    assert_rows(find_typo_candidates(labels.limit(0), ["field"]), [])


def test_shuffle_size_is_below_two_hashes_per_pattern(spark):
    words = [
        "".join(random.Random(seed).choices(string.ascii_letters, k=40))
        for seed in range(2000)
    ]
    rows = [("name", f"{words[0]}s", 2), *[("name", label, 1) for label in words]]
    labels = spark.createDataFrame(rows, LABELS_SCHEMA)
    pattern_count = 2 * sum(map(len, words))
    assert (
        0
        < measure_shuffle_bytes(lambda: find_typo_candidates(labels, ["field"]))
        < 16 * pattern_count
    )
