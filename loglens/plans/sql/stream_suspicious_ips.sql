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
ev AS (SELECT ip, try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') AS ts, TRY_CAST(code AS DOUBLE) AS code, CASE TRY_CAST(crawler AS DOUBLE) WHEN 1 THEN true WHEN 0 THEN false END AS crawler FROM fields),
win AS (
    SELECT ip, code, crawler, make_timestamp(CAST((floor(epoch(ts) / 10) * 10 - k * 10) * 1000000 AS BIGINT)) AS start
    FROM ev, (VALUES (0), (1)) AS t(k) WHERE ts IS NOT NULL
),
activity AS (
    SELECT ip, start, start + INTERVAL 20 SECOND AS "end", count(code) AS req_count,
           count(*) FILTER (WHERE crawler) AS cra_count
    FROM win GROUP BY ip, start
)
SELECT ip AS suspicious_ip, start, "end", req_count, cra_count FROM activity WHERE req_count > 1000
