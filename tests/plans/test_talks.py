import itertools
from collections import defaultdict
from datetime import date

import pytest

from tallyhouse.functions.dates import Years
from tallyhouse.plans.talks import cube, prepare, reports
from tallyhouse.plans.talks.prepare import Selection
from tests.comparison import assert_rows
from tests.plan_shapes import measure_shuffle_bytes

CONSTANT_METRIC_EXPRS = (
    "60 AS duration",
    "9 AS views_count",
    "1 AS laughter_count",
    "int(NULL) AS applause_count",
)


@pytest.fixture
def lookups(table):
    conferences = [(1, "Spring", "North"), (2, "Autumn", "North"), (3, "Spring", None)]
    return table(
        "lookups", *[(code, "conference", *rest) for code, *rest in conferences]
    )


@pytest.fixture
def talks(table):
    return table(
        "talks",
        {
            "talk_id": 1,
            "event_id": 1,
            "speaker_id": 5,
            "duration": 100,
            "main_tag": "art",
        },
        {
            "talk_id": 2,
            "event_id": 1,
            "speaker_id": 6,
            "duration": 200,
            "main_tag": "Art",
        },
        {"talk_id": 3, "event_id": 2, "speaker_id": 5, "duration": 600},
        {
            "talk_id": 4,
            "event_id": 99,
            "main_tag": "art",
            "film_date": date(2019, 12, 31),
        },
    )


@pytest.mark.parametrize(
    ("selection", "talk_ids"),
    [
        (Selection(), [1, 2, 3, 4]),
        (Selection(countries=["North"]), [1, 2, 3]),
        (Selection(conference_names=["Spring"], tags="art"), [1]),
        (Selection(filmed=Years(2015, 2019).as_period()), [4]),
        (Selection(tags=[]), []),
    ],
)
def test_selected_talks_match_all_active_filters(talks, lookups, selection, talk_ids):
    selected_df = reports.select_talk_details(talks, lookups, selection)
    assert sorted(row.talk_id for row in selected_df.collect()) == talk_ids


def test_country_drilldown_counts_distinct_speakers_and_averages_over_talks(
    talks, lookups
):
    measures_df = prepare.with_measures(talks)
    drilldown_df = reports.build_country_drilldown(
        measures_df, prepare.select_conferences(lookups)
    )
    assert_rows(
        drilldown_df.select(
            "level", "country", "conf_id", "talks", "avg_duration", "speakers"
        ),
        [
            ("conference", "North", 1, 2, 150.0, 2),
            ("conference", "North", 2, 1, 600.0, 1),
            ("conference", None, 3, 0, None, 0),
            ("country", "North", None, 3, 300.0, 2),
            ("country", None, None, 0, None, 0),
            ("total", None, None, 3, 300.0, 2),
        ],
    )


def test_detail_dataset_keeps_conferences_without_matching_talks(talks, lookups):
    selection = Selection(countries=["North"], tags=["art"])
    detail_df = prepare.build_detail_dataset(
        prepare.select_talks(talks, lookups, selection),
        prepare.select_conferences(lookups, selection),
    )
    assert_rows(detail_df.select("conf_id", "talk_id"), [(1, 1), (2, None)])


def test_laughter_rate_excludes_duration_of_talks_with_null_count(table):
    rows = [(300, 2, 10), (599, None, 30), (600, 1, None), (0, 9, 9), (None, 9, 9)]
    columns = ("duration", "laughter_count", "views_count")
    talks_df = table("talks", *[dict(zip(columns, row, strict=True)) for row in rows])
    assert_rows(
        reports.compute_reaction_by_length(talks_df),
        [(5, 2, 4.0, None, 20.0), (10, 1, 1.0, None, None)],
    )


def test_cube_distinct_counts_handle_nulls_and_duplicates(spark):
    # The first conference has two names, and shares one of them with the second.
    conferences = [
        (1, "North", "Spring"),
        (1, "North", None),
        (2, None, "Spring"),
        (None,) * 3,
    ]
    combinations = itertools.product(
        conferences, ("art", "", None), (2018, 2019, None), (5, 6, None)
    )
    rows = [
        (*conf, *rest, i % 4 or None)
        for i, (conf, *rest) in enumerate(combinations)
        if i % 5
    ]
    rows += rows[::7]
    rows_by_selection = defaultdict(list)
    for conference, country, name, tag, year, speaker, talk in rows:
        for selection in itertools.product(
            *[{None, value} for value in (country, name, tag, year)]
        ):
            rows_by_selection[selection].append((conference, talk, speaker, tag))
    expected = []
    for selection, group_rows in rows_by_selection.items():
        non_null = [
            [value for value in column if value is not None]
            for column in zip(*group_rows)
        ]
        conferences, _, speakers, tags = (len(set(column)) for column in non_null)
        counts = (conferences, len(non_null[1]), speakers, tags)
        expected.append((*selection, *counts, 60.0, 9, len(group_rows), None))
    detail_df = spark.createDataFrame(
        rows,
        "conf_id long, country string, event_name string, main_tag string, year int, "
        "speaker_id long, talk_id long",
    ).selectExpr("*", "make_date(year, 1, 1) AS film_date", *CONSTANT_METRIC_EXPRS)
    assert_rows(cube.build_selector_cube(detail_df), expected)
    assert_rows(cube.build_selector_cube(detail_df.limit(0)), [])


def test_cube_does_not_shuffle_each_talk_for_all_sixteen_grouping_sets(spark):
    detail_df = spark.range(20_000).selectExpr(
        "id AS talk_id",
        "xxhash64(id) AS speaker_id",
        "1 AS conf_id",
        "'North' AS country",
        "'Spring' AS event_name",
        "'art' AS main_tag",
        "date'2019-01-01' AS film_date",
        *CONSTANT_METRIC_EXPRS,
    )
    speaker_id_bytes = 20_000 * 8
    assert (
        0
        < measure_shuffle_bytes(lambda: cube.build_selector_cube(detail_df))
        < 8 * speaker_id_bytes
    )
