import pytest

from tallyhouse.plans.games import prepare, reports
from tallyhouse.plans.games.prepare import HIGH_SCORE, LOW_SCORE, MIDDLE_SCORE, NO_SCORE
from tests.comparison import assert_maps, assert_rows

BASE_GAME = {
    "name": "Quest",
    "platform": "WS2",
    "year_of_release": "2006.0",
    "genre": "Action",
}


@pytest.mark.parametrize("unit", [1, 10])
@pytest.mark.parametrize(
    ("include_top", "top"), [(True, HIGH_SCORE), (False, NO_SCORE)]
)
def test_score_category_boundaries(spark, unit, include_top, top):
    cases = {0.0: LOW_SCORE, 2.99: LOW_SCORE, 3.0: MIDDLE_SCORE, 7.99: MIDDLE_SCORE}
    cases |= {8.0: HIGH_SCORE, 10.0: top, 10.1: NO_SCORE, -1.0: NO_SCORE}
    scaled = {score * unit: label for score, label in cases.items()} | {None: NO_SCORE}
    scale = 10 * unit
    assert_maps(
        spark, lambda x: prepare.score_category(x, scale, include_top), "double", scaled
    )


def test_imputation_runs_before_normalisation_and_deduplication(table):
    raw_df = table(
        "video_games",
        *[
            BASE_GAME | {"eu_sales": sales, "rating": "K-A"}
            for sales in ("1", "1.0", "4", "unknown")
        ],
        BASE_GAME | {"genre": "ACTION", "eu_sales": "4", "rating": "E"},
        BASE_GAME | {"genre": ""},
        BASE_GAME | {"year_of_release": "soon"},
    )
    clean_df = prepare.clean_games(raw_df)
    assert_rows(
        clean_df.select(
            "platform", "genre", "eu_sales", "jp_sales", "user_score", "rating"
        ),
        [("PC2", "action", sales, None, -1.0, "E") for sales in (1.0, 2.0, 4.0)],
    )
    dropped_counts_df = reports.count_dropped_rows(
        prepare.typed_games(raw_df), clean_df
    )
    assert_rows(dropped_counts_df, [(7, 2, 2, 3, 4, 57.14)])


def test_validation_rejects_duplicates_and_unfilled_nulls(table):
    raw_df = table("video_games", BASE_GAME)
    clean_df = prepare.clean_games(raw_df)
    prepare.validate_clean_games(clean_df)
    with pytest.raises(ValueError, match="1 rows repeat"):
        prepare.validate_clean_games(clean_df.union(clean_df))
    with pytest.raises(ValueError, match="1 have a null"):
        prepare.validate_clean_games(prepare.typed_games(raw_df))
