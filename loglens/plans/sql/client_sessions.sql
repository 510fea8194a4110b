WITH req AS (
    SELECT ip AS client, CASE WHEN strpos(ip, '.') > 0 THEN regexp_replace(ip, '\.[^.]*$', '.0') ELSE ip END AS ip, accession,
           try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') AS ts,
           CASE WHEN ends_with(cik, '.0') THEN left(cik, length(cik) - 2) ELSE cik END AS cik,
           TRY_CAST(trunc(TRY_CAST(code AS DOUBLE)) AS INTEGER) AS code,
           coalesce(TRY_CAST(crawler AS DOUBLE) = 1, false) AS crawler
    FROM access_log
    WHERE ip IS DISTINCT FROM 'ip'
),
steps AS (
    SELECT client, ts, cik, ts - lag(ts) OVER (PARTITION BY client ORDER BY ts) > INTERVAL 30 MINUTE AS split
    FROM req WHERE client IS NOT NULL AND ts IS NOT NULL
),
numbered AS (SELECT *, count(*) FILTER (WHERE split) OVER (PARTITION BY client ORDER BY ts) AS nth FROM steps)
SELECT client AS ip, min(ts) AS start, max(ts) AS "end", count(*) AS req_count, count(DISTINCT cik) AS n_companies
FROM numbered GROUP BY client, nth
