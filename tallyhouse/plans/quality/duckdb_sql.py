"""DuckDB reference queries for the raw input audits, used to verify results in tests."""

from tallyhouse.sources.schemas import SCHEMAS

_KEYLESS_TABLES = (
    "purchases delivery_events video_games venues venue_prices investments fund_returns"
)
_RAW_FILES = "video_games venues venue_prices investments fund_returns"
_SCANNED_COLUMNS = {
    "video_games": "platform genre rating year_of_release eu_sales jp_sales user_score",
    "venues": "category district hours",
}
_LABEL_COLUMNS = {
    "talks": "main_tag speaker_occupation",
    "video_games": "platform genre",
    "venues": "category district",
    "venue_prices": "price",
    "investments": "market",
    "delivery_events": "event channel",
    "advertising_spend": "channel",
    "lookups": "country name",
}
_COLUMN_LABEL_EXPRS = {"name": "'name of ' || kind"}
_FOREIGN_KEY_TARGETS = {
    "purchases.id": "id FROM players",
    "adverts.id": "id FROM flats",
    "flats.id": "id FROM adverts",
    "venue_prices.id": "id FROM venues WHERE id IS NOT NULL",
    "players.race_id": "code FROM lookups WHERE kind = 'race'",
    "purchases.item_code": "code FROM lookups WHERE kind = 'item'",
    "talks.event_id": "code FROM lookups WHERE kind = 'conference'",
    "flats.city_id": "code FROM lookups WHERE kind = 'settlement'",
    "flats.type_id": "code FROM lookups WHERE kind = 'settlement_type'",
    "delivery_events.city_id": "code FROM lookups WHERE kind = 'delivery_city'",
}
_POPULATED_PREDICATES = {
    "string": "{} <> ''",
    "double": "isfinite({})",
    "int": "{} IS NOT NULL",
}

SOURCE_DUPLICATE_AUDIT = "UNION ALL".join(f"""
    SELECT '{table}' AS table_name, coalesce(sum(copies), 0)::BIGINT AS row_count,
           count(*) AS distinct_rows, row_count - distinct_rows AS duplicate_rows,
           coalesce(max(copies), 0) AS largest_group,
           100 * duplicate_rows / nullif(row_count, 0) AS duplicate_percent
    FROM (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL)
    """ for table in _KEYLESS_TABLES.split())

SOURCE_FOREIGN_KEY_AUDIT = "UNION ALL".join(f"""
    SELECT '{key}' AS foreign_key, count(*) AS row_count, count(*) FILTER (blank) AS null_rows,
           count(*) FILTER (lost) AS unmatched_rows,
           count(DISTINCT key) FILTER (lost) AS unmatched_keys,
           100 * unmatched_rows / nullif(row_count, 0) AS unmatched_percent
    FROM (SELECT {key} AS key, coalesce({key}::VARCHAR, '') = '' AS blank,
                 NOT blank AND {key} NOT IN (SELECT {target}) AS lost
          FROM {key.split(".")[0]})
    """ for key, target in _FOREIGN_KEY_TARGETS.items())

CATEGORY_SPELLING_VARIANTS = "UNION ALL".join(rf"""
    SELECT '{table}' AS table_name, column_name, raw_value, row_count,
           first(raw_value) OVER alike AS usual_value, first(row_count) OVER alike AS usual_count
    FROM (SELECT {_COLUMN_LABEL_EXPRS.get(column, repr(column))} AS column_name, {column} AS raw_value,
                 count(*) AS row_count
          FROM {table} GROUP BY ALL)
    WINDOW alike AS (PARTITION BY column_name,
                                  regexp_extract_all(lower(raw_value), '[^\pZ\t-\r\x85]+')
                     ORDER BY row_count DESC, raw_value)
    QUALIFY raw_value <> usual_value
    """ for table, columns in _LABEL_COLUMNS.items() for column in columns.split())

CATEGORY_VALUE_SCAN = "UNION ALL".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS raw_value,
           count(*) AS row_count,
           coalesce(lower(trim({column}, ' ')) IN ('', '-', 'unknown', 'tbd', 'n/a', 'n/d'), false)
               AS is_placeholder
    FROM {table} GROUP BY {column}
    """ for table, columns in _SCANNED_COLUMNS.items() for column in columns.split())

SOURCE_COLUMN_PROFILE = "UNION ALL".join(f"""
    SELECT '{table}' AS table_name, '{field.name}' AS column_name,
           '{field.dataType.simpleString()}' AS data_type, count(*) AS row_count,
           count(*) FILTER ({_POPULATED_PREDICATES[field.dataType.simpleString()].format(field.name)})
               AS filled_count,
           row_count - filled_count AS missing_count,
           missing_count / nullif(row_count, 0) AS missing_share
    FROM {table}
    """ for table in _RAW_FILES.split() for field in SCHEMAS[table])

_FREE_TEXT_LABELS = " UNION ALL ".join(
    rf"""
    SELECT '{table}' AS table_name, '{column}' AS column_name,
           lower(regexp_replace({column}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS label
    FROM {table}
    """
    for table, column in (
        ("video_games", "name"),
        ("video_games", "genre"),
        ("venues", "name"),
        ("investments", "market"),
    )
)

SOURCE_TYPO_CANDIDATES = f"""
WITH labels AS (
    SELECT *, count(*) AS label_rows FROM ({_FREE_TEXT_LABELS}) WHERE length(label) >= 5 GROUP BY ALL),
gaps AS (
    SELECT *, unnest([[left(label, place), substr(label, place + width + 1)] FOR width IN [0, 1]])
                  AS around
    FROM (SELECT *, unnest(range(length(label) + 1)) AS place FROM labels)),
near AS (
    SELECT DISTINCT table_name, column_name, a.label, a.label_rows, b.label AS usual_label,
           b.label_rows AS usual_rows
    FROM gaps a JOIN gaps b USING (table_name, column_name, around) WHERE a.label <> b.label)
SELECT *, count(*) OVER own AS near_labels FROM near
WINDOW own AS (PARTITION BY table_name, column_name, label)
QUALIFY row_number() OVER (own ORDER BY usual_rows DESC, usual_label) = 1
    AND usual_rows > label_rows
"""
