"""DuckDB reference queries used by the tests to validate the funding reports."""

from tallyhouse.plans.duckdb_sql import cells, finite_or_null, number
from tallyhouse.sources.schemas import FUNDING_TYPES, LETTERED_ROUNDS

_TEXTS = "name homepage_url category_list market status country_code state_code region city".split()
_DATES = "founded_at first_funding_at mid_funding_at last_funding_at".split()
_TYPES = ", ".join(FUNDING_TYPES)
_TYPE_NAMES = f"(SELECT unnest({list(FUNDING_TYPES)}) AS funding_type)"
_BY_TYPE = (
    f"unnest({list(FUNDING_TYPES)}) AS funding_type, unnest([{_TYPES}]) AS amount"
)
_DAY = """
CASE WHEN regexp_full_match({day}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
      AND year(TRY_CAST({day} AS DATE)) BETWEEN 1678 AND 2261
     THEN TRY_CAST({day} AS TIMESTAMP) END AS {day}
"""

TYPED_EXPORT = f"""
SELECT * REPLACE (
    {number("funding_total_usd", grouped=True)} AS funding_total_usd,
    nullif(founded_month, '') AS founded_month, nullif(founded_quarter, '') AS founded_quarter,
    {", ".join(f"nullif({name}, '') AS {name}" for name in _TEXTS + _DATES)},
    {", ".join(f"{finite_or_null(name)} AS {name}" for name in FUNDING_TYPES + LETTERED_ROUNDS)})
FROM investments
"""

_RECORDS = f"""
SELECT DISTINCT * REPLACE (
    {", ".join(_DAY.format(day=name) for name in _DATES)},
    {", ".join(f"coalesce({name}, 'n/d') AS {name}" for name in _TEXTS)})
FROM ({TYPED_EXPORT})
"""

FUNDING_CLEAN = f"""
SELECT * REPLACE (
    coalesce(mid_funding_at,
             first_funding_at + to_hours(12 * date_diff('day', first_funding_at, last_funding_at)))
        AS mid_funding_at)
FROM ({_RECORDS}) WHERE funding_total_usd IS NOT NULL
"""

FUNDING_CLEANING_LOSS = f"""
SELECT * EXCLUDE (exported), rows_before - rows_after AS removed_rows,
       100 * (exported - rows_after) / nullif(exported, 0) AS lost_percent
FROM (SELECT exported, unnest([1, 2]) AS position, unnest(['duplicates', 'missing_totals']) AS step,
             unnest([exported, different]) AS rows_before, unnest([different, funded]) AS rows_after
      FROM (SELECT (SELECT count(*) FROM investments) AS exported, count(*) AS different,
                   count(funding_total_usd) AS funded
            FROM ({_RECORDS})))
"""

FUNDING_NULLITY_CORRELATION = f"""
WITH flags AS MATERIALIZED (
    SELECT row_number() OVER () AS company, (COLUMNS(*) IS NULL)::INT FROM ({FUNDING_CLEAN})),
gaps AS (
    SELECT * FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (company)) INTO NAME field VALUE gap)
    QUALIFY min(gap) OVER (PARTITION BY field) < max(gap) OVER (PARTITION BY field))
SELECT a.field AS column_a, b.field AS column_b, sum(a.gap * b.gap)::BIGINT AS both_missing,
       corr(a.gap, b.gap) AS correlation
FROM gaps a JOIN gaps b ON a.company = b.company AND a.field < b.field
GROUP BY a.field, b.field
"""

FUNDING_DURATION_GROUPS = f"""
SELECT *, companies / sum(companies) OVER () AS company_share,
       total_funding / nullif(sum(total_funding) OVER (), 0) AS funds_share
FROM (SELECT CASE WHEN funding_rounds = 1 THEN 'Единичное финансирование'
                  WHEN span <= 365 THEN 'Срок финансирования до года'
                  ELSE 'Срок финансирования более года' END AS funding_group,
             count(*) AS companies, sum(funding_total_usd) AS total_funding
      FROM (SELECT *, date_diff('day', first_funding_at, last_funding_at) AS span
            FROM ({FUNDING_CLEAN}))
      WHERE funding_rounds = 1 OR funding_rounds > 1 AND span IS NOT NULL
      GROUP BY funding_group)
"""

_SEGMENTED = rf"""
SELECT *, count(*) OVER (PARTITION BY market) AS size,
       CASE WHEN size < 35 THEN 'niche' WHEN size <= 120 THEN 'mid' ELSE market END AS segment
FROM (SELECT * REPLACE (
          regexp_replace(market, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS market)
      FROM ({FUNDING_CLEAN}))
"""

FUNDING_MARKET_CLASSES = f"""
SELECT *, count(*) OVER (PARTITION BY size_class) AS markets_in_class
FROM (SELECT DISTINCT market, size AS companies,
             CASE WHEN size > 120 THEN 'Массовые' WHEN size >= 35 THEN 'Средние'
                  ELSE 'Нишевые' END AS size_class
      FROM ({_SEGMENTED}))
"""

FUNDING_MARKETS_COLLAPSED = f"""
SELECT segment, count(*) AS companies, count(DISTINCT market) AS markets
FROM ({_SEGMENTED}) GROUP BY segment
"""

FUNDING_HISTOGRAMS = f"""
WITH segmented AS ({_SEGMENTED}),
readings AS (
    SELECT 'funding_total_usd' AS subject, funding_total_usd AS x FROM segmented
    UNION ALL SELECT 'market_size', count(*) FROM segmented GROUP BY market),
extents AS (SELECT subject, min(x) AS lo, max(x) AS hi FROM readings GROUP BY subject),
placed AS (
    SELECT subject, x, CASE WHEN lo = hi THEN 1 WHEN x = hi THEN 300
                            ELSE 1 + floor(300 * (x - lo) / (hi - lo))::INT END AS bin
    FROM readings JOIN extents USING (subject))
SELECT subject, bin, lo + (bin - 1) * (hi - lo) / 300 AS bin_start,
       lo + bin * (hi - lo) / 300 AS bin_end, count(x) AS frequency
FROM (SELECT *, unnest(generate_series(1, if(lo = hi, 1, 300)))::INT AS bin FROM extents)
LEFT JOIN placed USING (subject, bin)
GROUP BY subject, bin, lo, hi
"""

FUNDING_TYPICAL_RANGE = f"""
SELECT count(*) AS companies, min(q[1]) AS q1, min(q[2]) AS median, min(q[3]) AS q3,
       min(x) FILTER (usual) AS whisker_low, max(x) FILTER (usual) AS whisker_high,
       count(*) FILTER (NOT usual) AS outliers
FROM (SELECT *, x BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS usual
      FROM (SELECT funding_total_usd AS x,
                   quantile_cont(funding_total_usd, [0.25, 0.5, 0.75]) OVER () AS q
            FROM ({FUNDING_CLEAN})))
"""

_MONTHS = [f"m{month:02}" for month in range(1, 13)]

FUNDING_MONTH_COMPLETENESS = f"""
SELECT *, len([m FOR m IN [{", ".join(_MONTHS)}] IF m = 0])::INT AS empty_months,
       EXISTS (SELECT 1 FROM fund_returns r WHERE r.year = counted.year) AS has_returns
FROM (SELECT year, {", ".join(f"count(*) FILTER (month = {m[1:]}) AS {m}" for m in _MONTHS)}
      FROM (SELECT unnest(range(2005, 2015))::INT AS year)
      LEFT JOIN (SELECT year(last_funding_at) AS year, month(last_funding_at) AS month
                 FROM ({FUNDING_CLEAN})) USING (year)
      GROUP BY year) counted
"""

_FLAGGED = f"""
SELECT *, year(mid_funding_at)::INT AS mid_year, q[1] - 1.5 * (q[2] - q[1]) AS lower_fence,
       q[2] + 1.5 * (q[2] - q[1]) AS upper_fence,
       funding_total_usd NOT BETWEEN lower_fence AND upper_fence AS is_outlier
FROM (SELECT *, quantile_cont(funding_total_usd, [0.25, 0.75]) OVER (PARTITION BY segment) AS q
      FROM ({_SEGMENTED}))
"""

FUNDING_OUTLIER_FLAGS = f"""
SELECT name, segment, funding_total_usd, lower_fence, upper_fence, is_outlier FROM ({_FLAGGED})
"""

FUNDING_OUTLIER_TOP_MARKETS = f"""
SELECT (row_number() OVER (ORDER BY share_outliers DESC, segment))::INT AS place, *
FROM (SELECT segment, count(*) AS total, count(*) FILTER (is_outlier) AS outliers,
             outliers / total AS share_outliers
      FROM ({_FLAGGED}) GROUP BY segment)
QUALIFY place <= 10
"""

FUNDING_ACTIVE_YEARS = f"""
SELECT mid_year, count(*) FILTER (is_outlier) AS outliers,
       count(*) FILTER (NOT is_outlier) AS companies,
       coalesce(sum(funding_rounds) FILTER (NOT is_outlier), 0)::BIGINT AS rounds,
       mid_year IS NOT NULL AND companies >= 50 AS is_active
FROM ({_FLAGGED}) GROUP BY mid_year
"""

FUNDING_FINAL_SET = f"""
SELECT name, segment, mid_year, funding_rounds, funding_total_usd,
       funding_total_usd / nullif(funding_rounds, 0) AS avg_round_usd, {_TYPES}
FROM ({_FLAGGED}) WHERE NOT is_outlier AND mid_year IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY mid_year) >= 50
"""

FUNDING_TYPE_TOTALS = f"""
SELECT *, total_usd / nullif(companies, 0) AS usd_per_company,
       (dense_rank() OVER (ORDER BY total_usd DESC))::INT AS amount_rank,
       (dense_rank() OVER (ORDER BY companies DESC))::INT AS popularity_rank
FROM (SELECT funding_type, coalesce(sum(amount), 0) AS total_usd,
             count(*) FILTER (amount <> 0) AS companies
      FROM {_TYPE_NAMES}
      LEFT JOIN (SELECT {_BY_TYPE} FROM ({FUNDING_FINAL_SET})) USING (funding_type)
      GROUP BY funding_type)
"""

FUNDING_YEARLY_ACTIVITY = f"""
SELECT mid_year, count(funding_rounds) AS company_count, sum(funding_rounds)::BIGINT AS rounds_sum,
       median(avg_round_usd) AS avg_round_med, sum(funding_total_usd) AS total_funding
FROM ({FUNDING_FINAL_SET}) GROUP BY mid_year
"""

FUNDING_GROWING_MARKETS = f"""
SELECT *, (funding_2014 - funding_2013) / funding_2013 AS growth
FROM (SELECT segment, sum(if(mid_year = 2013, funding_total_usd, 0)) AS funding_2013,
             sum(if(mid_year = 2014, funding_total_usd, 0)) AS funding_2014
      FROM ({FUNDING_FINAL_SET}) WHERE segment NOT IN ('mid', 'niche') GROUP BY segment)
WHERE funding_2013 > 0 AND funding_2014 > funding_2013
"""

FUNDING_GROWING_MARKET_SERIES = f"""
WITH chosen AS (
    SELECT * FROM ({FUNDING_FINAL_SET}) SEMI JOIN ({FUNDING_GROWING_MARKETS}) USING (segment))
SELECT segment, mid_year, coalesce(sum(funding_total_usd), 0) AS total_funding
FROM (SELECT segment, unnest((SELECT list(DISTINCT mid_year) FROM chosen)) AS mid_year
      FROM (SELECT DISTINCT segment FROM chosen))
LEFT JOIN chosen USING (segment, mid_year)
GROUP BY segment, mid_year
"""

_RETURNED = f"(SELECT year, {_BY_TYPE} FROM fund_returns)"

FUNDING_RETURNS_BY_TYPE = f"""
SELECT funding_type, coalesce(sum({finite_or_null("amount")}), 0) AS total_return_musd
FROM {_TYPE_NAMES} LEFT JOIN {_RETURNED} USING (funding_type) GROUP BY funding_type
"""

_SCALED = (
    "({x} - min({x}) OVER kind) / nullif(max({x}) OVER kind - min({x}) OVER kind, 0)"
)

FUNDING_RETURN_RATIOS = f"""
WITH ratios AS (
    SELECT *, returned_musd * 1000000 / nullif(funded_usd, 0) AS ratio,
           CASE WHEN ratio BETWEEN 0 AND 10 THEN ratio END AS return_share,
           CASE WHEN returned_musd IS NOT NULL
                THEN least(greatest(returned_musd / (funded_usd + 1e-6), 0), 10) END AS clipped
    FROM (SELECT year, funding_type, coalesce(sum(amount), 0) AS funded_usd
          FROM (SELECT mid_year AS year, {_BY_TYPE} FROM ({_FLAGGED}) WHERE NOT is_outlier)
          GROUP BY year, funding_type)
    JOIN (SELECT year, funding_type, sum({finite_or_null("amount")}) AS returned_musd
          FROM {_RETURNED} GROUP BY year, funding_type) USING (year, funding_type))
SELECT year, funding_type, funded_usd, returned_musd, return_share,
       {_SCALED.format(x="return_share")} AS normalised_share,
       {_SCALED.format(x="clipped")} AS clipped_index
FROM ratios WINDOW kind AS (PARTITION BY funding_type)
"""

FUNDING_RETURN_TREND = f"""
SELECT funding_type, count(y) AS years, count(*) FILTER (rose) AS rises,
       CASE WHEN count(y) > 1 THEN regr_slope(y, year) END AS slope,
       CASE WHEN count(y) > 1 THEN regr_r2(y, year) END AS r_squared
FROM (SELECT unnest(['venture', 'debt_financing', 'private_equity', 'seed_funding', 'angel'])
                 AS funding_type)
LEFT JOIN (SELECT funding_type, year, normalised_share AS y,
                  y > lag(normalised_share) OVER (PARTITION BY funding_type ORDER BY year) AS rose
           FROM ({FUNDING_RETURN_RATIOS}) WHERE normalised_share IS NOT NULL) USING (funding_type)
GROUP BY funding_type
"""

_YEAR_SUMS = ", ".join(
    f"sum(if(mid_year = {year}, funding_total_usd, 0)) AS y{year}"
    for year in range(2000, 2015)
)

FUNDING_MARKET_YEAR_PIVOT = f"""
SELECT segment, {_YEAR_SUMS},
       sum(if(mid_year BETWEEN 2000 AND 2014, 0, funding_total_usd)) AS other_years,
       sum(funding_total_usd) AS total_funding
FROM ({FUNDING_FINAL_SET}) WHERE segment NOT IN ('mid', 'niche') GROUP BY segment
"""

FUNDING_INVESTMENT_SHORTLIST = f"""
WITH series AS MATERIALIZED ({FUNDING_GROWING_MARKET_SERIES}),
runs AS (
    SELECT segment, (2014 - max(mid_year))::INT AS rising_years FROM series own
    WHERE mid_year <= 2014 AND NOT EXISTS (
        FROM series WHERE segment = own.segment AND mid_year = own.mid_year - 1
                      AND total_funding < own.total_funding)
    GROUP BY segment),
leaders AS (
    SELECT segment, funding_type, coalesce(sum(amount), 0) AS leading_type_usd
    FROM (SELECT segment, {_BY_TYPE} FROM ({FUNDING_FINAL_SET}))
    WHERE funding_type IN ('venture', 'debt_financing', 'private_equity', 'seed_funding', 'angel')
    GROUP BY segment, funding_type
    QUALIFY rank() OVER (PARTITION BY segment ORDER BY leading_type_usd DESC, funding_type) = 1)
SELECT (row_number() OVER (ORDER BY growth DESC, segment))::INT AS place, segment, funding_2014,
       growth, rising_years, funding_type AS leading_type, leading_type_usd,
       normalised_share AS return_2014, slope AS return_slope
FROM ({FUNDING_GROWING_MARKETS}) JOIN runs USING (segment) JOIN leaders USING (segment)
LEFT JOIN (SELECT * FROM ({FUNDING_RETURN_RATIOS}) WHERE year = 2014) USING (funding_type)
LEFT JOIN ({FUNDING_RETURN_TREND}) USING (funding_type)
WHERE segment <> 'n/d'
"""

FUNDING_MARKET_STUDY = cells(
    (
        "funding_duration_groups",
        FUNDING_DURATION_GROUPS,
        ["funding_group"],
        "companies total_funding company_share funds_share",
    ),
    (
        "funding_typical_range",
        FUNDING_TYPICAL_RANGE,
        [],
        "companies q1 median q3 whisker_low whisker_high outliers",
    ),
    (
        "funding_outlier_top_markets",
        FUNDING_OUTLIER_TOP_MARKETS,
        ["segment"],
        "place total outliers share_outliers",
    ),
    (
        "funding_month_completeness",
        FUNDING_MONTH_COMPLETENESS,
        ["year"],
        " ".join([*_MONTHS, "empty_months"]),
    ),
    (
        "funding_type_totals",
        FUNDING_TYPE_TOTALS,
        ["funding_type"],
        "total_usd companies usd_per_company amount_rank popularity_rank",
    ),
    (
        "funding_returns_by_type",
        FUNDING_RETURNS_BY_TYPE,
        ["funding_type"],
        "total_return_musd",
    ),
    (
        "funding_yearly_activity",
        FUNDING_YEARLY_ACTIVITY,
        ["mid_year"],
        "company_count rounds_sum avg_round_med total_funding",
    ),
    (
        "funding_growing_markets",
        FUNDING_GROWING_MARKETS,
        ["segment"],
        "funding_2013 funding_2014 growth",
    ),
    (
        "funding_return_ratios",
        FUNDING_RETURN_RATIOS,
        ["year", "funding_type"],
        "funded_usd returned_musd return_share normalised_share clipped_index",
    ),
)
