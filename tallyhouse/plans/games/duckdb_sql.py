"""DuckDB SQL versions of the video game reports, used as reference queries in tests."""

from tallyhouse.plans.duckdb_sql import cells, finite_or_null, number, round_half_up

TYPED_GAMES = f"""
SELECT nullif(name, '') AS name, nullif(platform, '') AS platform,
       CASE WHEN y = floor(y) AND y BETWEEN 0 AND 9999 THEN y::INT END AS year_of_release,
       nullif(genre, '') AS genre, {finite_or_null("na_sales")} AS na_sales,
       {number("eu_sales")} AS eu_sales, {number("jp_sales")} AS jp_sales,
       {finite_or_null("other_sales")} AS other_sales, {finite_or_null("critic_score")} AS critic_score,
       {number("user_score")} AS user_score, nullif(rating, '') AS rating
FROM (SELECT *, {number("year_of_release")} AS y FROM video_games)
"""

_FILLED_GAMES = f"""
SELECT * REPLACE (
    coalesce(eu_sales, if(platform IS NULL, NULL, avg(eu_sales) OVER alike)) AS eu_sales,
    coalesce(jp_sales, if(platform IS NULL, NULL, avg(jp_sales) OVER alike)) AS jp_sales,
    coalesce(critic_score, -1) AS critic_score, coalesce(user_score, -1) AS user_score,
    coalesce(rating, 'N/A') AS rating)
FROM ({TYPED_GAMES}) WHERE year_of_release IS NOT NULL AND genre IS NOT NULL
WINDOW alike AS (PARTITION BY platform, genre)
"""

GAMES_CLEAN = f"""
SELECT DISTINCT * REPLACE (lower(genre) AS genre, replace(platform, 'WS', 'PC') AS platform,
                           replace(rating, 'K-A', 'E') AS rating)
FROM ({_FILLED_GAMES})
"""

GAMES_MISSING_REPORT = f"""
WITH counts AS (
    SELECT 'typed' AS stage, count(*) AS n, count(COLUMNS(*)) FROM ({TYPED_GAMES})
    UNION ALL SELECT 'filled', count(*), count(COLUMNS(*)) FROM ({_FILLED_GAMES}))
SELECT stage, column_name, n - known AS missing_count, (n - known) / n AS missing_share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (stage, n)) INTO NAME column_name VALUE known)
WHERE known < n
"""

GAMES_ROW_LOSS = f"""
SELECT typed AS initial_rows, typed - filled AS incomplete_rows, filled - clean AS duplicate_rows,
       clean AS final_rows, typed - clean AS removed_rows,
       {round_half_up("100 * (typed - clean) / nullif(typed, 0)", 2)} AS removed_percent
FROM (SELECT (SELECT count(*) FROM video_games) AS typed,
             (SELECT count(*) FROM ({_FILLED_GAMES})) AS filled,
             (SELECT count(*) FROM ({GAMES_CLEAN})) AS clean)
"""

GAMES_SALES_IMPUTATION = f"""
WITH typed AS ({TYPED_GAMES})
SELECT name, platform, year_of_release, coalesce(eu_sales, eu) AS eu_sales,
       coalesce(jp_sales, jp) AS jp_sales, typed.eu_sales IS NULL AND eu IS NOT NULL AS eu_filled,
       typed.jp_sales IS NULL AND jp IS NOT NULL AS jp_filled
FROM typed
LEFT JOIN (SELECT platform, year_of_release, avg(eu_sales) AS eu, avg(jp_sales) AS jp
           FROM typed GROUP BY ALL) USING (platform, year_of_release)
"""

_SCORE_CATEGORY = """
CASE WHEN {score} NOT BETWEEN 0 AND 10 * {unit} THEN 'Оценка отсутствует'
     WHEN {score} < 3 * {unit} THEN 'Низкая оценка'
     WHEN {score} < 8 * {unit} THEN 'Средняя оценка' ELSE 'Высокая оценка' END
"""

GAMES_SCORED_SLICE = f"""
SELECT *, {_SCORE_CATEGORY.format(score="user_score", unit=1)} AS user_score_category,
       {_SCORE_CATEGORY.format(score="critic_score", unit=10)} AS critic_score_category
FROM ({GAMES_CLEAN}) WHERE year_of_release BETWEEN 2000 AND 2013
"""

_SOLD = f"""
SELECT *, coalesce(list_sum([na_sales, eu_sales, jp_sales, other_sales]), 0) AS sales
FROM ({GAMES_SCORED_SLICE})
"""

GAMES_SCORE_CATEGORY_COUNTS = f"""
SELECT scorer, category, count(name) AS games
FROM (SELECT name, unnest(['user', 'critic']) AS scorer,
             unnest([user_score_category, critic_score_category]) AS category
      FROM ({GAMES_SCORED_SLICE}))
GROUP BY scorer, category
"""

GAMES_TOP_PLATFORMS = f"""
SELECT (row_number() OVER (ORDER BY count(name) DESC, platform))::INT AS place,
       platform, count(name) AS games
FROM ({GAMES_SCORED_SLICE}) WHERE platform IS NOT NULL GROUP BY platform QUALIFY place <= 7
"""

GAMES_PLATFORM_TREND = f"""
WITH sold AS (SELECT * FROM ({_SOLD}) WHERE platform IS NOT NULL),
yearly AS (
    SELECT platform, year_of_release, count(name) AS games, coalesce(sum(sales), 0) AS total_sales
    FROM (SELECT DISTINCT platform, unnest(range(2000, 2014))::INT AS year_of_release FROM sold)
    LEFT JOIN sold USING (platform, year_of_release)
    GROUP BY platform, year_of_release)
SELECT *,
       total_sales / nullif(sum(total_sales) OVER (PARTITION BY year_of_release), 0) AS sales_share
FROM yearly
"""

GAMES_GENRE_REGION_SALES = f"""
SELECT *, total_sales / nullif(sum(total_sales) OVER (PARTITION BY region), 0) AS region_share
FROM (SELECT genre, region, coalesce(sum(sales), 0) AS total_sales
      FROM (SELECT genre, unnest(['na', 'eu', 'jp', 'other']) AS region,
                   unnest([na_sales, eu_sales, jp_sales, other_sales]) AS sales
            FROM ({GAMES_SCORED_SLICE}))
      GROUP BY genre, region)
"""

GAMES_RPG_EVOLUTION = f"""
SELECT year_of_release, count(name) FILTER (rpg) AS rpg_games,
       rpg_games / nullif(count(name), 0) AS games_share,
       coalesce(sum(sales) FILTER (rpg), 0) AS rpg_sales,
       rpg_sales / nullif(sum(sales), 0) AS sales_share,
       avg(critic_score) FILTER (rpg AND critic_score >= 0) AS avg_critic_score,
       avg(user_score) FILTER (rpg AND user_score >= 0) AS avg_user_score
FROM (SELECT *, genre = 'role-playing' AS rpg FROM ({_SOLD})) GROUP BY year_of_release
"""

GAMES_MARKET_STUDY = cells(
    (
        "games_missing_report",
        GAMES_MISSING_REPORT,
        ["stage", "column_name"],
        "missing_count missing_share",
    ),
    (
        "games_row_loss",
        GAMES_ROW_LOSS,
        [],
        "initial_rows incomplete_rows duplicate_rows final_rows removed_rows removed_percent",
    ),
    (
        "games_score_category_counts",
        GAMES_SCORE_CATEGORY_COUNTS,
        ["scorer", "category"],
        "games",
    ),
    ("games_top_platforms", GAMES_TOP_PLATFORMS, ["platform"], "place games"),
)
