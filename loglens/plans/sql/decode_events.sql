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
)
SELECT topic, "partition", "offset", ip, CAST(try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') AS DATE) AS date, cik, try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') AS ts,
       TRY_CAST(trunc(TRY_CAST(code AS DOUBLE)) AS INTEGER) AS code, CASE TRY_CAST(crawler AS DOUBLE) WHEN 1 THEN true WHEN 0 THEN false END AS crawler
FROM fields
