"""Common table expressions (CTEs) shared by the DuckDB queries."""

# ``streaks``: deduplicated events with a non-null user_id, and the streak length after each event.
USER_STREAKS = """
known AS (
    SELECT DISTINCT seq, ts, user_id, coalesce(is_abnormal, false) AS abnormal
    FROM user_events WHERE user_id IS NOT NULL
),
runs AS (
    SELECT *, count(*) FILTER (NOT abnormal) OVER (PARTITION BY user_id ORDER BY seq) AS run
    FROM known
),
streaks AS (
    SELECT *, count(*) FILTER (abnormal) OVER (PARTITION BY user_id, run ORDER BY seq) AS streak
    FROM runs
)"""

# ``prices``: price events with a non-null timestamp. NaN prices are converted to null.
TIMED_PRICES = """
prices AS (
    SELECT seq, ts, name, CASE WHEN NOT isnan(price) THEN price::DOUBLE END AS price
    FROM price_events WHERE ts IS NOT NULL
)"""

# ``fields``: contacts with the parsed ``doc``, name/tel/country strings and numeric ``tel_number``.
CONTACT_FIELDS = """
parsed AS (SELECT *, CASE WHEN json_valid(data) THEN data::JSON END AS doc FROM contacts),
texts AS (
    SELECT *,
        CASE WHEN json_type(doc, '$.name') NOT IN ('OBJECT', 'ARRAY')
             THEN doc ->> '$.name' END AS name,
        CASE WHEN json_type(doc, '$.tel') NOT IN ('OBJECT', 'ARRAY')
             THEN doc ->> '$.tel' END AS tel,
        CASE WHEN json_type(doc, '$.addr.country') NOT IN ('OBJECT', 'ARRAY')
             THEN doc ->> '$.addr.country' END AS country
    FROM parsed
),
fields AS (
    SELECT *,
        CASE WHEN regexp_full_match(tel, '[+-]?[0-9]+')
             THEN try_cast(tel AS BIGINT) END AS tel_number,
        json_type(doc, '$.tel') IN ('BIGINT', 'UBIGINT') AS tel_is_integer,
        json_type(doc, '$.addr.country') = 'VARCHAR' AS country_is_string
    FROM texts
)"""

# Matches a single word, using DuckDB regex syntax.
WORD_PATTERN = r"'[^\s\pZ\x0b\x1c-\x1f\x{85}]+'"
