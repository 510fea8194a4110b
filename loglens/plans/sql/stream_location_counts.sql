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
ev AS (SELECT CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}') AND list_bool_and(list_transform(string_split(ip, '.'), lambda x: CAST(x AS INTEGER) <= 255)) THEN CAST(string_split(ip, '.')[1] AS BIGINT) * 16777216 + CAST(string_split(ip, '.')[2] AS BIGINT) * 65536 + CAST(string_split(ip, '.')[3] AS BIGINT) * 256 + CAST(string_split(ip, '.')[4] AS BIGINT) END AS ip_num FROM fields),
addr AS (SELECT DISTINCT ip_num FROM ev WHERE ip_num IS NOT NULL),
region AS (
    SELECT a.ip_num, r.region_id, r.country, r.state, r.city
    FROM addr a JOIN ip_ranges r ON a.ip_num BETWEEN r.lo AND r.hi
    QUALIFY row_number() OVER (PARTITION BY a.ip_num ORDER BY r.lo DESC, r.region_id) = 1
)
SELECT CAST(0 AS BIGINT) AS batch_id, g.country, g.state, count(*) AS req_count
FROM ev e LEFT JOIN region g ON e.ip_num = g.ip_num
GROUP BY g.country, g.state
