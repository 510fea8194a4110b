WITH req AS (
    SELECT ip AS client, CASE WHEN strpos(ip, '.') > 0 THEN regexp_replace(ip, '\.[^.]*$', '.0') ELSE ip END AS ip, accession,
           try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') AS ts,
           CASE WHEN ends_with(cik, '.0') THEN left(cik, length(cik) - 2) ELSE cik END AS cik,
           TRY_CAST(trunc(TRY_CAST(code AS DOUBLE)) AS INTEGER) AS code,
           coalesce(TRY_CAST(crawler AS DOUBLE) = 1, false) AS crawler
    FROM access_log
    WHERE ip IS DISTINCT FROM 'ip'
),
comp AS (SELECT cik, min(name) AS company FROM companies GROUP BY cik),
mix AS (
    SELECT CAST(ts AS DATE) AS day, cik, count(*) AS req_count,
           count(*) FILTER (WHERE code BETWEEN 200 AND 299) AS n_2xx, count(*) FILTER (WHERE code BETWEEN 300 AND 399) AS n_3xx,
           count(*) FILTER (WHERE code BETWEEN 400 AND 499) AS n_4xx, count(*) FILTER (WHERE code BETWEEN 500 AND 599) AS n_5xx,
           count(*) FILTER (WHERE code IS NULL OR code NOT BETWEEN 200 AND 599) AS n_other
    FROM req WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT m.day, m.cik, c.company, req_count, n_2xx, n_3xx, n_4xx, n_5xx, n_other FROM mix m LEFT JOIN comp c ON m.cik = c.cik
