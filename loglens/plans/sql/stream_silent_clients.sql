WITH req AS (
    SELECT ip, CASE WHEN ends_with(cik, '.0') THEN left(cik, length(cik) - 2) ELSE cik END AS cik,
           try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') AS ts,
           TRY_CAST(trunc(TRY_CAST(code AS DOUBLE)) AS INTEGER) AS code
    FROM access_log
    WHERE ip <> 'ip' AND try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
followed AS (
    SELECT ip, ts, lead(ts) OVER (PARTITION BY ip ORDER BY ts) AS next,
           count(*) OVER (PARTITION BY ip ORDER BY ts RANGE BETWEEN INTERVAL 10 MINUTE PRECEDING AND CURRENT ROW) AS n
    FROM req
)
SELECT ip, ts AS last_seen, n AS req_count
FROM followed
WHERE coalesce(next, (SELECT max(ts) FROM req)) > ts + INTERVAL 10 MINUTE AND n >= 20
