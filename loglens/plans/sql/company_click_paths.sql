WITH req AS (
    SELECT ip AS client, CASE WHEN strpos(ip, '.') > 0 THEN regexp_replace(ip, '\.[^.]*$', '.0') ELSE ip END AS ip, accession,
           try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') AS ts,
           CASE WHEN ends_with(cik, '.0') THEN left(cik, length(cik) - 2) ELSE cik END AS cik,
           TRY_CAST(trunc(TRY_CAST(code AS DOUBLE)) AS INTEGER) AS code,
           coalesce(TRY_CAST(crawler AS DOUBLE) = 1, false) AS crawler
    FROM access_log
    WHERE ip IS DISTINCT FROM 'ip'
),
ordered AS (
    SELECT client, ts, cik, lead(ts) OVER w AS next_ts, lead(cik) OVER w AS next_cik
    FROM req WHERE client IS NOT NULL AND ts IS NOT NULL AND cik IS NOT NULL AND NOT crawler
    WINDOW w AS (PARTITION BY client ORDER BY ts, cik)
)
SELECT cik AS from_cik, next_cik AS to_cik, count(*) AS n_steps, count(DISTINCT client) AS n_clients
FROM ordered WHERE next_cik != cik AND next_ts - ts <= INTERVAL 30 MINUTE GROUP BY ALL
