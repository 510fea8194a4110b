WITH req AS (
    SELECT ip, CASE WHEN ends_with(cik, '.0') THEN left(cik, length(cik) - 2) ELSE cik END AS cik,
           try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') AS ts,
           TRY_CAST(trunc(TRY_CAST(code AS DOUBLE)) AS INTEGER) AS code
    FROM access_log
    WHERE ip <> 'ip'
)
SELECT f.ip, f.cik, f.ts AS failed_at, min(s.ts) AS recovered_at
FROM req f JOIN req s ON s.ip = f.ip AND s.cik = f.cik AND s.ts > f.ts AND s.ts <= f.ts + INTERVAL 60 SECOND
WHERE f.code BETWEEN 400 AND 599 AND s.code BETWEEN 200 AND 299
GROUP BY f.ip, f.cik, f.ts
