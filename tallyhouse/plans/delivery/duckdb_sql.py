"""DuckDB reference queries used by the tests to validate the delivery metrics."""

_IN_PERIOD = "BETWEEN DATE '2021-05-01' AND DATE '2021-06-30'"
_PERIOD_DATES = "DATE '2021-05-01' + unnest(range(61))::INT"
_CITY_NAMES = (
    "(SELECT code AS city_id, name AS city FROM lookups WHERE kind = 'delivery_city')"
)

DISTINCT_EVENTS = "SELECT DISTINCT * EXCLUDE (received_at) FROM delivery_events"

PRICED_ORDERS = f"""
SELECT * FROM ({DISTINCT_EVENTS})
WHERE event = 'order' AND user_id IS NOT NULL AND isfinite(revenue)
"""

_FIRST_TOUCH_CHANNELS = """
SELECT user_id, channel FROM delivery_events WHERE event_time IS NOT NULL AND channel IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time, channel) = 1
"""

DELIVERY_DAU = f"""
SELECT log_date, count(user_id) AS dau
FROM (SELECT DISTINCT log_date, user_id FROM delivery_events JOIN {_CITY_NAMES} USING (city_id)
      WHERE city = 'Саранск' AND event = 'order' AND log_date {_IN_PERIOD})
GROUP BY log_date QUALIFY row_number() OVER (ORDER BY log_date) <= 10
"""

DELIVERY_CONVERSION = f"""
SELECT city_id, city, log_date, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (event = 'order') AS ordering_users,
       100 * ordering_users / active_users AS conversion_percent
FROM delivery_events LEFT JOIN {_CITY_NAMES} USING (city_id)
WHERE user_id IS NOT NULL AND log_date {_IN_PERIOD}
GROUP BY city_id, city, log_date
"""

DELIVERY_AVERAGE_CHECK = f"""
SELECT *, revenue / buyers AS average_check, revenue / orders AS revenue_per_order
FROM (SELECT city_id, city, date_trunc('month', log_date)::DATE AS month_start, count(*) AS orders,
             count(DISTINCT user_id) AS buyers, sum(revenue) AS revenue
      FROM ({PRICED_ORDERS}) LEFT JOIN {_CITY_NAMES} USING (city_id)
      WHERE log_date {_IN_PERIOD} GROUP BY ALL)
"""

DELIVERY_ORDER_DELAYS = """
WITH orders AS (
    SELECT *, first_received::DATE - log_date AS delay
    FROM (SELECT * EXCLUDE (received_at), min(received_at) AS first_received, count(*) AS copies
          FROM delivery_events WHERE event = 'order' AND log_date IS NOT NULL GROUP BY ALL)),
delays AS (
    SELECT delay::INT AS days_late, count(*) AS orders,
           (sum(copies) - count(*))::BIGINT AS resent_copies
    FROM orders GROUP BY delay)
SELECT *, (SELECT 100 * avg((delay <= days_late)::INT) FROM orders) AS arrived_percent FROM delays
"""

DELIVERY_CUSTOMER_LTV = f"""
SELECT user_id, count(*) AS orders, sum(revenue) AS ltv, min(log_date) AS first_order_date,
       max(log_date) AS last_order_date
FROM ({PRICED_ORDERS}) WHERE log_date {_IN_PERIOD} GROUP BY user_id
"""

DELIVERY_LTV_BY_CHANNEL = f"""
SELECT channel, count(*) AS customers, sum(ltv) AS total_ltv, avg(ltv) AS mean_ltv,
       median(ltv) AS median_ltv
FROM ({DELIVERY_CUSTOMER_LTV}) LEFT JOIN ({_FIRST_TOUCH_CHANNELS}) USING (user_id) GROUP BY channel
"""

DELIVERY_ACQUISITION_PAYBACK = f"""
WITH won AS (
    SELECT * FROM (SELECT user_id, min(log_date) AS won_on FROM ({PRICED_ORDERS}) GROUP BY user_id)
    LEFT JOIN ({_FIRST_TOUCH_CHANNELS}) USING (user_id) WHERE won_on {_IN_PERIOD}),
entries AS (
    SELECT won.channel, log_date, 0 AS spend, 0 AS is_new, revenue
    FROM ({PRICED_ORDERS}) JOIN won USING (user_id) WHERE log_date {_IN_PERIOD}
    UNION ALL
    SELECT channel, won_on, 0, 1, 0 FROM won
    UNION ALL
    SELECT channel, spend_date, if(isfinite(spend), spend, 0), 0, 0
    FROM advertising_spend WHERE spend_date {_IN_PERIOD}),
days AS (
    SELECT d.channel, d.log_date, coalesce(sum(spend), 0) AS spend,
           coalesce(sum(is_new), 0)::BIGINT AS new_customers, coalesce(sum(revenue), 0) AS revenue
    FROM (SELECT channel, {_PERIOD_DATES} AS log_date FROM (SELECT DISTINCT channel FROM entries)) d
    LEFT JOIN entries e ON e.channel IS NOT DISTINCT FROM d.channel AND e.log_date = d.log_date
    GROUP BY d.channel, d.log_date)
SELECT *,
       sum(spend) OVER so_far / nullif(sum(new_customers) OVER so_far, 0)
           AS cost_per_customer_to_date,
       sum(revenue) OVER so_far / nullif(sum(new_customers) OVER so_far, 0) AS ltv_to_date,
       sum(revenue) OVER so_far / if(sum(spend) OVER so_far >= 5e-7, sum(spend) OVER so_far, NULL)
           AS return_on_spend_to_date,
       return_on_spend_to_date >= 1 AS paid_back
FROM days WINDOW so_far AS (PARTITION BY channel ORDER BY log_date)
"""

DELIVERY_RETENTION_COHORTS = f"""
WITH users AS (
    SELECT user_id, min(log_date) AS cohort_date,
           count(*) OVER (PARTITION BY min(log_date)) AS cohort_users
    FROM delivery_events WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT cohort_date, (log_date - cohort_date)::INT AS day_number, cohort_users,
       count(DISTINCT user_id) AS retained_users,
       100 * retained_users / cohort_users AS retention_percent
FROM delivery_events JOIN users USING (user_id)
WHERE log_date IS NOT NULL AND cohort_date {_IN_PERIOD}
GROUP BY cohort_date, day_number, cohort_users
"""

DELIVERY_FUNNEL = f"""
WITH visits AS (
    SELECT city_id, list(DISTINCT event) AS seen, unnest([1, 2, 3, 4]) AS stage,
           ['main_page', 'menu_page', 'add_to_cart', 'order'] AS stages
    FROM delivery_events WHERE visitor_id IS NOT NULL AND log_date {_IN_PERIOD}
    GROUP BY city_id, visitor_id)
SELECT *, 100 * visitors / nullif(lag(visitors) OVER city, 0) AS percent_of_previous,
       100 * visitors / nullif(first(visitors) OVER city, 0) AS percent_of_first
FROM (SELECT city_id, stage, stages[stage] AS event,
             count(*) FILTER (list_has_all(seen, stages[1:stage])) AS visitors
      FROM visits GROUP BY ALL)
WINDOW city AS (PARTITION BY city_id ORDER BY stage)
"""

DELIVERY_METRIC_ANOMALIES = f"""
WITH ordered AS (
    SELECT * FROM delivery_events
    WHERE event = 'order' AND user_id IS NOT NULL AND city_id IS NOT NULL
      AND log_date {_IN_PERIOD}),
days AS (
    SELECT city_id, log_date, count(DISTINCT user_id) AS dau
    FROM (SELECT city_id, {_PERIOD_DATES} AS log_date FROM (SELECT DISTINCT city_id FROM ordered))
    LEFT JOIN ordered USING (city_id, log_date) GROUP BY city_id, log_date)
SELECT city_id, log_date, dau, v[16] - 1.5 * (v[46] - v[16]) AS lower_fence,
       v[46] + 1.5 * (v[46] - v[16]) AS upper_fence,
       dau NOT BETWEEN lower_fence AND upper_fence AS is_anomaly
FROM days
JOIN (SELECT city_id, list(dau::DOUBLE ORDER BY dau) AS v FROM days GROUP BY city_id)
    USING (city_id)
"""

DELIVERY_DASHBOARD_BUILD = f"""
WITH here AS (
    SELECT *, event = 'order' AND isfinite(revenue) AS priced
    FROM ({DISTINCT_EVENTS}) JOIN {_CITY_NAMES} USING (city_id)
    WHERE city = 'Саранск' AND user_id IS NOT NULL),
days AS (
    SELECT log_date, count(DISTINCT user_id) AS active_users,
           count(DISTINCT user_id) FILTER (event = 'order') AS dau,
           coalesce(sum(revenue) FILTER (priced), 0) AS revenue,
           count(DISTINCT user_id) FILTER (priced) AS buyers,
           count(DISTINCT user_id) FILTER (came_back) AS retained
    FROM here
    LEFT JOIN (SELECT DISTINCT user_id, log_date - 1 AS log_date, true AS came_back FROM here)
        USING (user_id, log_date)
    WHERE log_date {_IN_PERIOD} GROUP BY log_date)
SELECT log_date, active_users, dau, 100 * dau / active_users AS conversion_percent, revenue,
       revenue / nullif(buyers, 0) AS average_check,
       (SELECT sum(revenue) / count(DISTINCT user_id) FROM here
        WHERE priced AND here.log_date BETWEEN DATE '2021-05-01' AND days.log_date) AS ltv_to_date,
       100 * retained / active_users AS next_day_retention_percent
FROM days
"""

DELIVERY_DAILY_UPSERT = f"""
SELECT city_id, log_date, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (event = 'order') AS dau,
       count(*) FILTER (event = 'order') AS orders,
       coalesce(sum(revenue) FILTER (event = 'order' AND isfinite(revenue)), 0) AS revenue
FROM ({DISTINCT_EVENTS}) WHERE user_id IS NOT NULL AND log_date IS NOT NULL
GROUP BY city_id, log_date
"""
