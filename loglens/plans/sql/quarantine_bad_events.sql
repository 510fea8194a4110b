WITH msg AS (
    SELECT topic, "partition", "offset", value,
           CASE WHEN json_valid(v) AND json_type(CAST(v AS JSON)) = 'OBJECT' THEN v END AS j
    FROM (SELECT *, decode(value) AS v FROM wire_events)
),
fields AS (
    SELECT topic, "partition", "offset", value, j,
           json_extract_string(j, '$.ip') AS ip, json_extract_string(j, '$.date') AS date,
           json_extract_string(j, '$.time') AS time, json_extract_string(j, '$.cik') AS cik,
           json_extract_string(j, '$.code') AS code, json_extract_string(j, '$.crawler') AS crawler
    FROM msg
),
reasons AS (
    SELECT topic, "partition", "offset", decode(value) AS value,
           CASE WHEN j IS NULL THEN 'unparseable'
                WHEN ip IS NULL OR date IS NULL OR time IS NULL THEN 'missing_field'
                WHEN try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_time' END AS reason
    FROM fields
)
SELECT topic, "partition", "offset", value, reason FROM reasons WHERE reason IS NOT NULL
