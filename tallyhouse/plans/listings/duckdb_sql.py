"""DuckDB reference queries for the property reports, used to verify results in tests."""

from tallyhouse.plans.duckdb_sql import cells, finite_or_null, round_half_up

_TRIMMED_FLATS = f"""
WITH sane AS (
    SELECT * REPLACE ({finite_or_null("total_area")} AS total_area,
                      {finite_or_null("ceiling_height")} AS ceiling_height)
    FROM flats)
SELECT * FROM sane
WHERE total_area < (SELECT round(quantile_cont(total_area, 0.99), 9) FROM sane)
  AND (rooms IS NULL OR rooms < (SELECT quantile_disc(rooms, 0.99) FROM sane))
  AND (balcony IS NULL OR balcony < (SELECT quantile_disc(balcony, 0.99) FROM sane))
  AND (ceiling_height IS NULL
       OR ceiling_height > (SELECT round(quantile_cont(ceiling_height, 0.01), 9) FROM sane)
       AND ceiling_height < (SELECT round(quantile_cont(ceiling_height, 0.99), 9) FROM sane))
"""

_ADVERTISED_FLATS = f"""
SELECT *, last_price / nullif(total_area, 0) AS costs,
       CASE WHEN whole_days BETWEEN DATE '0001-01-01' - first_day_exposition
                                AND DATE '9999-12-31' - first_day_exposition
            THEN first_day_exposition + whole_days::INT END AS removed_on,
       CASE WHEN settlement = 'Санкт-Петербург' THEN settlement
            ELSE 'Ленинградская область' END AS region,
       CASE WHEN days_exposition IS NULL THEN 'non category'
            WHEN days_exposition BETWEEN 1 AND 30 THEN '1. Около одного месяца'
            WHEN days_exposition BETWEEN 31 AND 90 THEN '2. От одного до трёх месяцев'
            WHEN days_exposition BETWEEN 91 AND 180 THEN '3. От трёх месяцев до полугода'
            WHEN days_exposition > 180 THEN '4. Более полугода' END AS activity_segment
FROM (SELECT id, first_day_exposition, {finite_or_null("last_price")} AS last_price,
             {finite_or_null("days_exposition")} AS days_exposition,
             round_even({finite_or_null("days_exposition")}, 0) AS whole_days
      FROM adverts)
JOIN ({_TRIMMED_FLATS}) USING (id)
LEFT JOIN (SELECT code AS city_id, name AS settlement, true AS is_located
           FROM lookups WHERE kind = 'settlement') USING (city_id)
LEFT JOIN (SELECT code AS type_id, name AS settlement_type
           FROM lookups WHERE kind = 'settlement_type') USING (type_id)
"""

_TOWN_ADVERTS = f"""
SELECT * FROM ({_ADVERTISED_FLATS})
WHERE settlement_type = 'город' AND year(first_day_exposition) BETWEEN 2015 AND 2018
"""

LISTING_MARKET_STOCK = f"""
WITH stays AS (
    SELECT region, costs, first_day_exposition AS day,
           if(whole_days IS NULL, 'inf'::DOUBLE, greatest(whole_days, 0)) AS stay,
           unnest(range(DATE '2015-01-01', DATE '2019-01-01', INTERVAL 1 MONTH))::DATE AS start
    FROM ({_ADVERTISED_FLATS})
    WHERE settlement_type = 'город' AND is_located AND first_day_exposition IS NOT NULL),
aged AS (
    SELECT *, start - day AS at_start, last_day(start) - day AS at_end,
           at_end >= 0 AND stay > at_end AS remains
    FROM stays)
SELECT region, start AS month_start,
       count(*) FILTER (at_start > 0 AND stay >= at_start) AS opening_stock,
       count(*) FILTER (0 BETWEEN at_start AND at_end) AS published,
       count(*) FILTER (stay BETWEEN at_start AND at_end) AS removed,
       count(*) FILTER (remains) AS closing_stock,
       closing_stock / nullif(removed, 0) AS months_of_supply,
       median(costs) FILTER (remains) AS median_costs,
       median(at_end::DOUBLE) FILTER (remains) AS median_age_days
FROM aged GROUP BY region, start
"""

FLATS_PERCENTILE_TRIM = f"""
SELECT id, total_area, rooms, balcony, ceiling_height FROM ({_TRIMMED_FLATS})
"""

LISTINGS_CLEAN = f"""
SELECT id, region, activity_segment, days_exposition, last_price, total_area, costs, rooms,
       balcony, floors_total
FROM ({_TOWN_ADVERTS}) WHERE is_located
"""

LISTING_ACTIVITY_SEGMENTS = f"""
SELECT region, activity_segment, count(*) AS count_flats,
       {round_half_up("100 * count(*) / sum(count(*)) OVER (PARTITION BY region)", 2)}
           AS share_count_flats,
       {round_half_up("avg(last_price)", 2)} AS avg_price, {round_half_up("avg(costs)", 2)} AS avg_costs,
       {round_half_up("avg(total_area)", 2)} AS avg_total_area, median(rooms) AS median_rooms,
       median(balcony) AS median_balcony, median(floors_total) AS median_floors_total
FROM ({LISTINGS_CLEAN}) GROUP BY region, activity_segment
"""

LISTING_SEASONALITY = f"""
WITH studied AS ({_TOWN_ADVERTS}),
published AS (
    SELECT month(first_day_exposition) AS m, count(*) AS n, avg(costs) AS price,
           avg(total_area) AS area
    FROM studied GROUP BY m),
removed AS (
    SELECT month(removed_on) AS m, count(*) AS n, avg(costs) AS price, avg(total_area) AS area
    FROM studied GROUP BY m)
SELECT m::INT AS number_month,
       ['Январь', 'Февраль', 'Март', 'Апрель', 'Май', 'Июнь', 'Июль', 'Август', 'Сентябрь',
        'Октябрь', 'Ноябрь', 'Декабрь'][m] AS month,
       (dense_rank() OVER (ORDER BY p.n DESC))::INT AS publish_rank, p.n AS publish_count,
       {round_half_up("p.price", 2)} AS publish_avg_cost, {round_half_up("p.area", 2)} AS publish_avg_area,
       (dense_rank() OVER (ORDER BY r.n DESC NULLS FIRST))::INT AS removing_rank,
       r.n AS removing_count,
       {round_half_up("r.price", 2)} AS removing_avg_cost, {round_half_up("r.area", 2)} AS removing_avg_area
FROM published p LEFT JOIN removed r USING (m)
"""

LISTINGS_DASHBOARD_BUILD = f"""
SELECT tile, region, label, count(*) AS adverts, count(days_exposition) AS removed,
       100 * count(days_exposition) / count(*) AS removed_percent,
       avg(days_exposition) FILTER (days_exposition >= 0) AS avg_days_on_market,
       avg(last_price) AS avg_price, avg(costs) AS avg_costs, avg(total_area) AS avg_total_area
FROM (SELECT *,
             unnest(['region', 'settlement', 'settlement_type', 'rooms', 'activity_segment',
                     'publication_month', 'removal_month']) AS tile,
             unnest([region, settlement, settlement_type, rooms::VARCHAR, activity_segment,
                     strftime(first_day_exposition, '%Y-%m-01'),
                     strftime(removed_on, '%Y-%m-01')]) AS label
      FROM ({_ADVERTISED_FLATS}) WHERE is_located)
GROUP BY tile, region, label
"""

LISTING_TIME_TO_SALE = f"""
WITH timed AS (
    SELECT region, days_exposition IS NOT NULL AS gone,
           if(gone, removed_on, (SELECT max(first_day_exposition) FROM adverts))
               - first_day_exposition AS days
    FROM ({_TOWN_ADVERTS}) WHERE is_located),
weeks AS (
    SELECT region, (days // 7 + 1)::INT AS week, count(*) FILTER (gone) AS removed,
           count(*) FILTER (NOT gone) AS still_listed
    FROM timed WHERE days >= 0 GROUP BY ALL),
risks AS (
    SELECT region, week,
           (SELECT sum(removed + still_listed)::BIGINT FROM weeks later
            WHERE later.region = weeks.region AND later.week >= weeks.week) AS on_market,
           removed, still_listed
    FROM weeks)
SELECT *, 100 - 100 * product(1 - removed / on_market) OVER (PARTITION BY region ORDER BY week)
              AS removed_percent
FROM risks
"""

LISTINGS_MARKET_STUDY = cells(
    (
        "listing_activity_segments",
        LISTING_ACTIVITY_SEGMENTS,
        ["region", "activity_segment"],
        "count_flats share_count_flats avg_price avg_costs avg_total_area median_rooms"
        " median_balcony median_floors_total",
    ),
    (
        "listing_seasonality",
        LISTING_SEASONALITY,
        ["number_month"],
        "publish_rank publish_count publish_avg_cost publish_avg_area removing_rank"
        " removing_count removing_avg_cost removing_avg_area",
    ),
)
