WITH req AS (
    SELECT ip AS client, CASE WHEN strpos(ip, '.') > 0 THEN regexp_replace(ip, '\.[^.]*$', '.0') ELSE ip END AS ip, accession,
           try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') AS ts,
           CASE WHEN ends_with(cik, '.0') THEN left(cik, length(cik) - 2) ELSE cik END AS cik,
           TRY_CAST(trunc(TRY_CAST(code AS DOUBLE)) AS INTEGER) AS code,
           coalesce(TRY_CAST(crawler AS DOUBLE) = 1, false) AS crawler
    FROM access_log
    WHERE ip IS DISTINCT FROM 'ip'
)
SELECT cik, accession, count(*) AS n_reads, count(DISTINCT client) AS n_clients
FROM req WHERE accession IS NOT NULL AND code BETWEEN 200 AND 299 AND NOT crawler GROUP BY ALL
