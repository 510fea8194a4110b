WITH req AS (
    SELECT ip AS client, CASE WHEN strpos(ip, '.') > 0 THEN regexp_replace(ip, '\.[^.]*$', '.0') ELSE ip END AS ip, accession,
           try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') AS ts,
           CASE WHEN ends_with(cik, '.0') THEN left(cik, length(cik) - 2) ELSE cik END AS cik,
           TRY_CAST(trunc(TRY_CAST(code AS DOUBLE)) AS INTEGER) AS code,
           coalesce(TRY_CAST(crawler AS DOUBLE) = 1, false) AS crawler
    FROM access_log
    WHERE ip IS DISTINCT FROM 'ip'
),
top AS (
    SELECT ts, count(*) AS total_count, CAST(row_number() OVER (ORDER BY count(*) DESC, ts) AS INTEGER) AS position
    FROM req WHERE ts IS NOT NULL GROUP BY ts QUALIFY position <= 10
)
SELECT t.position, t.ts AS start, r.ip, t.total_count, count(*) AS req_count
FROM top t JOIN req r ON t.ts = r.ts GROUP BY ALL
