"""DuckDB reference queries for the monetisation reports, used to verify results in tests."""

from tallyhouse.plans.duckdb_sql import cells, finite_or_null, round_half_up

PAYER_SHARE = f"""
SELECT count(*) AS total_count, sum(payer)::BIGINT AS payer_count,
       {round_half_up("100 * avg(payer)", 4)} AS payer_share
FROM players
"""

PAYER_SHARE_BY_RACE = f"""
SELECT race_id, name AS race, sum(payer)::BIGINT AS payer_race_count,
       count(race_id) AS race_count, {round_half_up("100 * avg(payer)", 4)} AS payer_race_share
FROM players LEFT JOIN lookups ON kind = 'race' AND code = race_id
GROUP BY race_id, name
"""

RACE_PAYER_SIGNIFICANCE = """
WITH races AS (
    SELECT race_id, name AS race, count(*) AS n, sum(payer)::BIGINT AS payers, avg(payer) AS p,
           nullif(sum(count(*)) OVER () - count(*), 0) AS other_n,
           sum(sum(payer)) OVER () - sum(payer) AS other_payers, 1.959963984540054::DOUBLE AS z
    FROM players LEFT JOIN lookups ON kind = 'race' AND code = race_id
    WHERE payer IN (0, 1) GROUP BY race_id, name),
terms AS (
    SELECT *, (p + z * z / (2 * n)) / (1 + z * z / n) AS middle,
           z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS half_width,
           (payers + other_payers) / (n + other_n) AS overall,
           nullif(sqrt(overall * (1 - overall) * (1 / n + 1 / other_n)), 0) AS standard_error
    FROM races)
SELECT race_id, race, n AS players, payers, 100 * p AS payer_percent,
       100 * (middle - half_width) AS low_percent, 100 * (middle + half_width) AS high_percent,
       (p - other_payers / other_n) / standard_error AS z_score,
       coalesce(abs(z_score) > z, false) AS differs
FROM terms
"""

PURCHASE_AMOUNT_STATS = f"""
SELECT count(transaction_id) AS total_count_transactions, sum(x) AS total_sum_amount,
       min(x) AS min_amount, max(x) AS max_amount, {round_half_up("avg(x)", 4)} AS avg_amount,
       {round_half_up("median(x)", 4)} AS median_amount,
       {round_half_up("stddev_samp(x)", 4)} AS stand_dev_amount
FROM (SELECT transaction_id, {finite_or_null("amount")} AS x FROM purchases)
"""

ZERO_PURCHASE_SHARE = f"""
SELECT *, {round_half_up("100 * zero_count / nullif(total_count, 0)", 4)} AS zero_share
FROM (SELECT count(*) FILTER (amount = 0) AS zero_count, count(transaction_id) AS total_count
      FROM purchases)
"""

ITEM_POPULARITY = f"""
WITH paid AS (SELECT * FROM purchases WHERE isfinite(amount) AND amount <> 0),
items AS (
    SELECT name, count(transaction_id) AS sales, count(DISTINCT id) AS buyers,
           (SELECT nullif(count(transaction_id), 0) FROM paid) AS all_sales,
           (SELECT nullif(count(DISTINCT id), 0) FROM paid) AS all_buyers
    FROM paid LEFT JOIN lookups ON kind = 'item' AND code = item_code
    GROUP BY name)
SELECT name AS game_items, sales AS count_items,
       {round_half_up("100 * sales / all_sales", 4)} AS share_items,
       {round_half_up("100 * buyers / all_buyers", 4)} AS share_users
FROM items
"""

ITEM_REVENUE_CLASSES = f"""
SELECT *, 100 * revenue / sum(revenue) OVER () AS revenue_percent,
       100 * sum(revenue) OVER (ORDER BY revenue DESC, item_code NULLS FIRST)
           / sum(revenue) OVER () AS running_percent,
       CASE WHEN {round_half_up("running_percent - revenue_percent", 4)} < 80 THEN 'A'
            WHEN {round_half_up("running_percent - revenue_percent", 4)} < 95 THEN 'B'
            ELSE 'C' END AS revenue_class
FROM (SELECT item_code, name AS game_items, count(*) AS sales,
             {round_half_up("sum(amount)", 4)} AS revenue
      FROM purchases LEFT JOIN lookups ON kind = 'item' AND code = item_code
      WHERE isfinite(amount) AND amount > 0 GROUP BY item_code, name)
"""

ITEM_PAIR_AFFINITY = """
WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY item_code) AS buyers
    FROM (SELECT DISTINCT id, item_code, name
          FROM purchases LEFT JOIN lookups ON kind = 'item' AND code = item_code
          WHERE id IS NOT NULL AND item_code IS NOT NULL AND isfinite(amount) AND amount <> 0))
SELECT a.item_code, b.item_code AS other_code, a.name AS item_name, b.name AS other_name,
       a.buyers AS item_buyers, b.buyers AS other_buyers, count(*) AS common_buyers,
       count(*) / a.buyers AS confidence,
       count(*) / a.buyers * (SELECT count(DISTINCT id) FROM bought) / b.buyers AS lift
FROM bought a JOIN bought b ON a.id = b.id AND a.item_code <> b.item_code
GROUP BY a.item_code, b.item_code, a.name, b.name, a.buyers, b.buyers
"""

RACE_PURCHASE_ACTIVITY = f"""
WITH bought AS (SELECT *, isfinite(amount) AND amount <> 0 AS paid FROM purchases),
races AS (
    SELECT name AS race, count(DISTINCT p.id) AS users, count(DISTINCT b.id) AS buyers,
           count(DISTINCT b.id) FILTER (payer = 1) AS payers,
           nullif(count(DISTINCT b.id) FILTER (paid AND name IS NOT NULL), 0) AS spenders,
           count(transaction_id) FILTER (paid) AS transactions,
           avg(amount) FILTER (paid AND name IS NOT NULL) AS mean_amount,
           sum(amount) FILTER (paid) AS spent
    FROM players p
    LEFT JOIN lookups ON kind = 'race' AND code = race_id
    LEFT JOIN bought b ON b.id = p.id
    GROUP BY name)
SELECT race, users AS count_users, buyers AS count_users_events,
       {round_half_up("buyers / users", 4)} AS share_count_users_events,
       {round_half_up("payers / spenders", 4)} AS share_users_payer,
       {round_half_up("transactions / spenders", 4)} AS avg_count_events_users,
       {round_half_up("mean_amount", 4)} AS avg_amount_users,
       {round_half_up("spent / spenders", 4)} AS avg_sum_amount_users
FROM races
"""

PURCHASE_EXACT_PERCENTILES = """
WITH amounts AS (
    SELECT 'item' AS scope, item_code, amount FROM purchases WHERE isfinite(amount)
    UNION ALL SELECT 'all', NULL, amount FROM purchases WHERE isfinite(amount)),
sorted AS (
    SELECT scope, item_code, count(*) AS n, list(amount ORDER BY amount) AS ascending,
           unnest([1, 25, 50, 75, 99]) AS pct,
           unnest(quantile_cont(amount, [0.01, 0.25, 0.5, 0.75, 0.99])) AS interpolated
    FROM amounts GROUP BY scope, item_code)
SELECT scope, item_code, pct, n, interpolated, ascending[ceil(pct * n / 100)::BIGINT] AS discrete
FROM sorted
"""

MONETISATION_STUDY = cells(
    ("payer_share", PAYER_SHARE, [], "total_count payer_count payer_share"),
    (
        "payer_share_by_race",
        PAYER_SHARE_BY_RACE,
        ["race_id"],
        "payer_race_count race_count payer_race_share",
    ),
    (
        "purchase_amount_stats",
        PURCHASE_AMOUNT_STATS,
        [],
        "total_count_transactions total_sum_amount min_amount max_amount avg_amount"
        " median_amount stand_dev_amount",
    ),
    (
        "zero_purchase_share",
        ZERO_PURCHASE_SHARE,
        [],
        "zero_count total_count zero_share",
    ),
    (
        "item_popularity",
        ITEM_POPULARITY,
        ["game_items"],
        "count_items share_items share_users",
    ),
    (
        "race_purchase_activity",
        RACE_PURCHASE_ACTIVITY,
        ["race"],
        "count_users count_users_events share_count_users_events share_users_payer"
        " avg_count_events_users avg_amount_users avg_sum_amount_users",
    ),
)
