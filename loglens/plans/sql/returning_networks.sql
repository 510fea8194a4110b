WITH req AS (
    SELECT DISTINCT CASE WHEN strpos(ip, '.') > 0 THEN regexp_replace(ip, '\.[^.]*$', '.0') ELSE ip END AS ip,
           CAST(try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') AS DATE) AS day
    FROM access_log
    WHERE ip <> 'ip' AND try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
SELECT a.day, CAST(d.n AS INTEGER) AS days_later, count(*) AS n_networks, count(b.ip) AS n_returned
FROM req a CROSS JOIN range(1, 7) d(n) LEFT JOIN req b ON b.ip = a.ip AND b.day = a.day + CAST(d.n AS INTEGER)
WHERE a.day + CAST(d.n AS INTEGER) <= (SELECT max(day) FROM req)
GROUP BY a.day, d.n
