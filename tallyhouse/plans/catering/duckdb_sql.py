"""DuckDB reference queries used to verify the catering reports in tests."""

from tallyhouse.plans.duckdb_sql import cells, finite_or_null

_PRICES = rf"""
SELECT nullif(id, '') AS id, nullif(price, '') AS price, nullif(avg_bill, '') AS avg_bill,
       CASE WHEN avg_bill LIKE 'Средний счёт%' THEN figure END AS middle_avg_bill,
       CASE WHEN regexp_matches(avg_bill, '^Цена (одной )?чашки капучино') THEN figure END
           AS middle_coffee_cup
FROM (SELECT *, regexp_replace(avg_bill, '[\pZ\t-\r\x85]', '', 'g') AS compact,
             regexp_extract_all(compact, '[0-9]+')::DOUBLE[] AS numbers,
             CASE WHEN len(numbers) <= 2 THEN {finite_or_null("list_avg(numbers)")} END AS figure
      FROM venue_prices)
"""

VENUE_PRICE_PARSE = f"SELECT * EXCLUDE (price) FROM ({_PRICES})"

VENUES_MERGED = f"""
SELECT *, coalesce(contains(lower(hours), 'ежедневно, круглосуточно'), false) AS is_24_7
FROM (SELECT nullif(id, '') AS id, lower(nullif(name, '')) AS name,
             nullif(category, '') AS category, lower(nullif(address, '')) AS address,
             nullif(district, '') AS district, nullif(hours, '') AS hours,
             {finite_or_null("rating")} AS rating, chain, {finite_or_null("seats")} AS seats
      FROM venues)
LEFT JOIN ({_PRICES}) USING (id)
"""

VENUE_IMPLICIT_DUPLICATES = f"""
SELECT id, name, address, category, district, price,
       count(*) OVER (PARTITION BY name, address) AS group_size
FROM ({VENUES_MERGED}) QUALIFY group_size > 1
"""

VENUE_GAPS_BY_CATEGORY = "UNION ALL".join(
    f"""
    SELECT category, count(*) AS venues, '{column}' AS column_name,
           count(*) - count({column}) AS missing_count, missing_count / count(*) AS missing_share
    FROM ({VENUES_MERGED}) GROUP BY category
    """
    for column in "hours rating seats price middle_avg_bill middle_coffee_cup".split()
)

VENUE_CHAIN_FLAG_AUDIT = """
SELECT lower(name) AS name, count(DISTINCT lower(address)) AS addresses,
       count(*) FILTER (chain = 1) AS chain_rows, count(*) FILTER (chain = 0) AS independent_rows,
       CASE WHEN min(chain) < max(chain) THEN 'flags disagree'
            WHEN min(chain) = 1 AND addresses = 1 THEN 'chain at one address'
            WHEN max(chain) = 0 AND addresses > 1 THEN 'independent at several addresses'
       END AS finding
FROM venues
WHERE chain IN (0, 1)
  AND lower(trim(name, ' ')) NOT IN ('', '-', 'unknown', 'tbd', 'n/a', 'n/d')
  AND lower(trim(address, ' ')) NOT IN ('', '-', 'unknown', 'tbd', 'n/a', 'n/d')
GROUP BY lower(name) HAVING finding IS NOT NULL
"""

VENUE_DISTRIBUTION = f"""
SELECT breakdown, label, count(*) AS venues,
       count(*) / sum(count(*)) OVER (PARTITION BY breakdown) AS share
FROM (SELECT unnest(['category', 'district', 'central_category']) AS breakdown,
             unnest([category, district,
                     if(district = 'Центральный административный округ', category, NULL)]) AS label
      FROM ({VENUES_MERGED}))
WHERE label IS NOT NULL GROUP BY breakdown, label
"""

VENUE_CHAIN_SHARE = f"""
SELECT if(grouping(category) = 1, 'all', 'category') AS scope, category, count(chain) AS total,
       count(*) FILTER (chain = 1) AS chain_venues,
       count(*) FILTER (chain = 0) AS independent_venues,
       chain_venues / nullif(total, 0) AS share_chain
FROM ({VENUES_MERGED}) GROUP BY ROLLUP (category)
HAVING grouping(category) = 1 OR category IS NOT NULL
"""

VENUE_SEATS_SUMMARY = f"""
WITH summary AS (
    SELECT if(grouping(category) = 1, 'all', 'category') AS scope, category, count(seats) AS n,
           avg(seats) AS mean_seats, stddev_samp(seats) AS std_seats, min(seats) AS min_seats,
           quantile_cont(seats, 0.25) AS q1, median(seats) AS median,
           quantile_cont(seats, 0.75) AS q3, max(seats) AS max_seats, list(seats) AS everything
    FROM ({VENUES_MERGED}) GROUP BY ROLLUP (category)
    HAVING grouping(category) = 1 OR category IS NOT NULL)
SELECT * EXCLUDE (everything, usual), list_min(usual) AS whisker_low,
       list_max(usual) AS whisker_high, n - coalesce(len(usual), 0) AS outliers
FROM (SELECT *, [x FOR x IN everything
                 IF x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)] AS usual
      FROM summary)
"""

VENUE_RATING_MEANS = f"""
SELECT breakdown, label, count(rating) AS rated_venues, avg(rating) AS mean_rating
FROM (SELECT unnest(['category', 'price']) AS breakdown, unnest([category, price]) AS label, rating
      FROM ({VENUES_MERGED}))
WHERE label IS NOT NULL GROUP BY breakdown, label
"""

VENUE_TOP_CHAINS = f"""
SELECT (row_number() OVER (ORDER BY count(id) DESC, name, category))::INT AS place,
       name, category, count(id) AS outlets, avg(rating) AS mean_rating
FROM ({VENUES_MERGED}) WHERE chain = 1 AND name IS NOT NULL AND category IS NOT NULL
GROUP BY name, category QUALIFY place <= 15
"""

VENUE_BILL_BY_DISTRICT = f"""
SELECT district, count(middle_avg_bill) AS priced_venues, avg(middle_avg_bill) AS mean_bill,
       median(middle_avg_bill) AS median_bill
FROM ({VENUES_MERGED}) WHERE district IS NOT NULL GROUP BY district
"""

VENUE_COFFEE_BY_DISTRICT = f"""
SELECT district, count(middle_coffee_cup) AS priced_venues, avg(middle_coffee_cup) AS mean_cup,
       median(middle_coffee_cup) AS median_cup
FROM ({VENUES_MERGED}) WHERE district IS NOT NULL GROUP BY district
"""

VENUE_ROUND_THE_CLOCK = f"""
SELECT is_24_7, count(*) AS venues FROM ({VENUES_MERGED}) GROUP BY is_24_7
"""

_BIN = """
CASE WHEN {x} IS NOT NULL THEN greatest(1, ceil(
    10 * ({x} - min({x}) OVER ()) / nullif(max({x}) OVER () - min({x}) OVER (), 0) - 1e-9)) END
"""

VENUE_ASSOCIATION_MATRIX = f"""
WITH names AS (
    SELECT unnest(['category', 'chain', 'district', 'is_24_7', 'price', 'rating', 'seats']) AS name,
           unnest(range(1, 8)) AS position),
pairs AS (
    SELECT a.name AS attribute_a, b.name AS attribute_b, a.position AS i, b.position AS j
    FROM names a JOIN names b ON a.name < b.name),
binned AS (
    SELECT [category, chain::VARCHAR, district, is_24_7::VARCHAR, price,
            ({_BIN.format(x="rating")})::VARCHAR, ({_BIN.format(x="seats")})::VARCHAR] AS v
    FROM ({VENUES_MERGED})),
seen AS (
    SELECT i, j, v[i] AS x, v[j] AS y, count(*) AS observed
    FROM binned JOIN pairs ON v[i] IS NOT NULL AND v[j] IS NOT NULL GROUP BY ALL),
tested AS (
    SELECT i, j, n, count(DISTINCT x) AS r, count(DISTINCT y) AS k,
           sum(pow(coalesce(observed, 0) - nx * ny / n, 2) / (nx * ny / n)) AS statistic
    FROM (SELECT i, j, sum(observed) AS n FROM seen GROUP BY ALL)
    JOIN (SELECT i, j, x, sum(observed) AS nx FROM seen GROUP BY ALL) USING (i, j)
    JOIN (SELECT i, j, y, sum(observed) AS ny FROM seen GROUP BY ALL) USING (i, j)
    LEFT JOIN seen USING (i, j, x, y)
    GROUP BY i, j, n)
SELECT attribute_a, attribute_b, coalesce(n, 0)::BIGINT AS n, coalesce(r, 0) AS levels_a,
       coalesce(k, 0) AS levels_b, CASE WHEN least(r, k) > 1 THEN statistic END AS chi2,
       sqrt(chi2 / (n * (least(r, k) - 1))) AS cramers_v
FROM pairs LEFT JOIN tested USING (i, j)
"""

CATERING_MARKET_STUDY = cells(
    ("venue_distribution", VENUE_DISTRIBUTION, ["breakdown", "label"], "venues share"),
    (
        "venue_chain_share",
        VENUE_CHAIN_SHARE,
        ["scope", "category"],
        "total chain_venues independent_venues share_chain",
    ),
    (
        "venue_seats_summary",
        VENUE_SEATS_SUMMARY,
        ["scope", "category"],
        "n mean_seats std_seats min_seats q1 median q3 max_seats whisker_low whisker_high outliers",
    ),
    (
        "venue_rating_means",
        VENUE_RATING_MEANS,
        ["breakdown", "label"],
        "rated_venues mean_rating",
    ),
    (
        "venue_top_chains",
        VENUE_TOP_CHAINS,
        ["name", "category"],
        "place outlets mean_rating",
    ),
    (
        "venue_bill_by_district",
        VENUE_BILL_BY_DISTRICT,
        ["district"],
        "priced_venues mean_bill median_bill",
    ),
    ("venue_round_the_clock", VENUE_ROUND_THE_CLOCK, ["is_24_7"], "venues"),
)
