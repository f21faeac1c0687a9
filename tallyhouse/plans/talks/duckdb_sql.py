"""DuckDB reference queries for the talks dashboard, used to verify results in tests."""

_CONFERENCES = """
(SELECT code AS conf_id, name AS event_name, country FROM lookups WHERE kind = 'conference')
"""

TALKS_VOLUME_KPIS = f"""
SELECT (SELECT count(*) FROM {_CONFERENCES}) AS conferences,
       (SELECT count(*) FROM {_CONFERENCES} ANTI JOIN talks ON event_id = conf_id)
           AS conferences_without_talks,
       count(*) AS talks, count(DISTINCT speaker_id) AS speakers, count(DISTINCT main_tag) AS tags
FROM talks
"""

TALKS_COUNTRY_DRILLDOWN = f"""
SELECT CASE grouping(country, conf_id) WHEN 0 THEN 'conference' WHEN 1 THEN 'country'
            ELSE 'total' END AS level,
       country, conf_id, event_name, count(talk_id) AS talks, avg(duration) AS avg_duration,
       max(views_count) AS max_views, sum(applause_count)::BIGINT AS applause,
       count(DISTINCT speaker_id) AS speakers
FROM {_CONFERENCES} LEFT JOIN talks ON event_id = conf_id
GROUP BY GROUPING SETS ((country, conf_id, event_name), (country), ())
"""

TALKS_CONFERENCE_FORMAT = f"""
WITH held AS (SELECT * FROM talks JOIN {_CONFERENCES} ON event_id = conf_id)
SELECT count(*) AS conferences, avg(speakers) AS avg_speakers, avg(talks) AS avg_talks,
       (SELECT avg(duration) FROM held) AS avg_talk_duration,
       avg(stage_time) AS avg_conference_duration
FROM (SELECT count(DISTINCT speaker_id) AS speakers, count(*) AS talks, sum(duration) AS stage_time
      FROM held GROUP BY conf_id)
"""

TALKS_TOP_FUNNIEST = """
SELECT (row_number() OVER (ORDER BY laughter_count DESC, talk_id))::INT AS place,
       talk_id, title, speaker_name, laughter_count
FROM talks WHERE laughter_count IS NOT NULL QUALIFY place <= 10
"""

TALKS_TOP_TAGS = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, main_tag))::INT AS place,
       main_tag, count(*) AS talks
FROM talks WHERE main_tag IS NOT NULL GROUP BY main_tag QUALIFY place <= 20
"""

TALKS_TAG_REACTION = """
SELECT main_tag, count(*) AS talks, sum(views_count)::BIGINT AS total_views,
       avg(views_count) AS avg_views, avg(laughter_count) AS avg_laughter,
       avg(applause_count) AS avg_applause
FROM talks GROUP BY main_tag
"""

TALKS_TOPIC_REACTION = r"""
SELECT first(main_tag ORDER BY uses DESC, main_tag) AS main_tag, count(*) AS talks,
       sum(views_count)::BIGINT AS total_views, avg(views_count) AS avg_views,
       avg(laughter_count) AS avg_laughter, avg(applause_count) AS avg_applause
FROM (SELECT *, count(*) OVER (PARTITION BY main_tag) AS uses FROM talks)
GROUP BY regexp_extract_all(lower(main_tag), '[^\pZ\t-\r\x85]+')
"""

TALKS_LENGTH_REACTION = """
SELECT duration // 300 * 5 AS from_minutes, count(*) AS talks,
       600 * sum(laughter_count) / sum(duration) FILTER (laughter_count IS NOT NULL)
           AS laughs_per_10_minutes,
       600 * sum(applause_count) / sum(duration) FILTER (applause_count IS NOT NULL)
           AS applause_per_10_minutes,
       median(views_count) AS median_views
FROM talks WHERE duration > 0 GROUP BY from_minutes
"""

TALKS_OCCUPATION_APPLAUSE = """
SELECT (row_number() OVER (ORDER BY applause DESC, speaker_occupation))::INT AS place, *
FROM (SELECT speaker_occupation, count(*) AS talks, count(DISTINCT speaker_id) AS speakers,
             coalesce(sum(applause_count), 0)::BIGINT AS applause
      FROM talks WHERE speaker_occupation IS NOT NULL GROUP BY speaker_occupation)
"""

TALKS_SPEAKER_APPEAL = """
SELECT *, dense_rank() OVER (ORDER BY total_views DESC) AS views_rank
FROM (SELECT speaker_id, min(speaker_name) AS speaker_name, count(*) AS talks,
             coalesce(sum(views_count), 0)::BIGINT AS total_views,
             coalesce(sum(laughter_count), 0)::BIGINT AS laughter,
             coalesce(sum(applause_count), 0)::BIGINT AS applause
      FROM talks WHERE speaker_id IS NOT NULL GROUP BY speaker_id)
"""

TALKS_DETAIL_SELECTION = f"""
SELECT talk_id, event_name, country, title, description, url, film_date, main_tag, speaker_name,
       speaker_occupation, duration, views_count, laughter_count, applause_count
FROM talks JOIN {_CONFERENCES} ON event_id = conf_id
WHERE country = 'Norvessa' AND main_tag IN ('science', 'technology', 'design')
  AND film_date BETWEEN DATE '2015-01-01' AND DATE '2019-12-31'
"""

TALKS_DASHBOARD_BUILD = f"""
SELECT conf_id, event_name, country, talk_id, title, url, film_date, duration, views_count,
       main_tag, laughter_count, applause_count, speaker_id, speaker_name, speaker_occupation
FROM talks FULL JOIN {_CONFERENCES} ON event_id = conf_id
"""

TALKS_SELECTOR_CUBE = f"""
SELECT country, event_name, main_tag, film_year, count(DISTINCT conf_id) AS conferences,
       count(DISTINCT talk_id) AS talks, count(DISTINCT speaker_id) AS speakers,
       count(DISTINCT tag) AS tags, avg(duration) AS avg_duration, max(views_count) AS max_views,
       sum(laughter_count)::BIGINT AS laughter, sum(applause_count)::BIGINT AS applause
FROM (SELECT *, main_tag AS tag, year(film_date)::INT AS film_year FROM ({TALKS_DASHBOARD_BUILD}))
GROUP BY CUBE (country, event_name, main_tag, film_year)
HAVING count(*) > 0
   AND (grouping(country) = 1 OR country IS NOT NULL)
   AND (grouping(event_name) = 1 OR event_name IS NOT NULL)
   AND (grouping(main_tag) = 1 OR main_tag IS NOT NULL)
   AND (grouping(film_year) = 1 OR film_year IS NOT NULL)
"""
