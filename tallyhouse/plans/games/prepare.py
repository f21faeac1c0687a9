"""Clean the game catalogue in three stages: type casting, imputation and deduplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lower

from tallyhouse.functions.bands import Band, band_label
from tallyhouse.functions.dates import Years
from tallyhouse.functions.parsing import parse_number, parse_year
from tallyhouse.functions.predicates import all_not_null
from tallyhouse.functions.text import replace_text
from tallyhouse.operators.cleaning import blanks_to_null, impute_group_means
from tallyhouse.operators.duplicates import find_duplicate_rows

STUDY_YEARS = Years(2000, 2013)

# Sales columns to impute, mapped to their imputation flag columns.
IMPUTED_SALES_COLUMNS = {"eu_sales": "eu_filled", "jp_sales": "jp_filled"}
# Sentinel values for missing scores and age ratings.
MISSING_MARKERS = {"critic_score": -1.0, "user_score": -1.0, "rating": "N/A"}
# Legacy codes and their replacements.
LEGACY_CODES = {"platform": ("WS", "PC"), "rating": ("K-A", "E")}

# Score category labels: low, medium, high and no score.
LOW_SCORE = "Низкая оценка"
MIDDLE_SCORE = "Средняя оценка"
HIGH_SCORE = "Высокая оценка"
NO_SCORE = "Оценка отсутствует"


def typed_games(catalogue: DataFrame) -> DataFrame:
    """Parse numeric columns, keeping all rows; 'unknown', 'tbd' and blanks become null."""
    numeric_cols = {
        name: parse_number(name) for name in ("eu_sales", "jp_sales", "user_score")
    }
    year_cols = {"year_of_release": parse_year("year_of_release")}
    return blanks_to_null(catalogue).withColumns(year_cols | numeric_cols)


def is_complete() -> Column:
    """Return a predicate for typed rows that have the required release year and genre."""
    return all_not_null("year_of_release", "genre")


def impute_games(typed_df: DataFrame) -> DataFrame:
    """Drop incomplete rows and fill missing sales, scores and ratings.

    Sales are imputed with the mean by platform and genre; scores and ratings get sentinel values.
    """
    imputed_df = impute_group_means(
        typed_df.filter(is_complete()), IMPUTED_SALES_COLUMNS, ["platform", "genre"]
    )
    return imputed_df.select(*typed_df.columns).fillna(MISSING_MARKERS)


def deduplicate_games(imputed_df: DataFrame) -> DataFrame:
    """Normalise genre case and legacy codes, then drop duplicate rows."""
    code_cols = {
        name: replace_text(name, old, new) for name, (old, new) in LEGACY_CODES.items()
    }
    return imputed_df.withColumns({"genre": lower("genre"), **code_cols}).distinct()


def clean_games(catalogue: DataFrame) -> DataFrame:
    """Cast, impute and deduplicate the raw catalogue."""
    return deduplicate_games(impute_games(typed_games(catalogue)))


def validate_clean_games(games: DataFrame) -> None:
    """Raise ``ValueError`` if a stored catalogue has a duplicate, or a null score or rating."""
    duplicate_count = find_duplicate_rows(games).count()
    null_row_count = games.filter(~all_not_null(*MISSING_MARKERS)).count()
    if duplicate_count or null_row_count:
        raise ValueError(
            f"the catalogue is not clean: {duplicate_count} rows repeat "
            f"and {null_row_count} have a null score or rating"
        )


def score_category(
    score: Column | str, max_score: int, include_top: bool = True
) -> Column:
    """Bucket a score as low (below 30% of ``max_score``), medium or high (80% and above).

    Out-of-range scores map to ``NO_SCORE``, as does ``max_score`` if ``include_top`` is false.
    """
    middle_threshold = max_score * 3 / 10
    high_threshold = max_score * 8 / 10
    bands = (
        Band(LOW_SCORE, 0, middle_threshold, include_high=False),
        Band(MIDDLE_SCORE, middle_threshold, high_threshold, include_high=False),
        Band(HIGH_SCORE, high_threshold, max_score, include_high=include_top),
    )
    return band_label(score, bands, NO_SCORE)


def select_scored_games(
    games: DataFrame, years: Years = STUDY_YEARS, include_top: bool = True
) -> DataFrame:
    """Filter cleaned games to releases in ``years`` and add user and critic score categories."""
    return games.filter(years.holds("year_of_release")).withColumns(
        {
            "user_score_category": score_category("user_score", 10, include_top),
            "critic_score_category": score_category("critic_score", 100, include_top),
        }
    )
