WITH req AS (
    SELECT DISTINCT ip AS client, try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') AS ts
    FROM access_log
    WHERE ip <> 'ip' AND try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
steps AS (SELECT *, ts - lag(ts) OVER (PARTITION BY client ORDER BY ts) > INTERVAL 30 MINUTE AS split FROM req),
numbered AS (SELECT *, count(*) FILTER (WHERE split) OVER (PARTITION BY client ORDER BY ts) AS nth FROM steps),
visits AS (SELECT min(ts) AS first, max(ts) AS last FROM numbered GROUP BY client, nth),
present AS (
    SELECT second, count(*) AS clients
    FROM (SELECT unnest(generate_series(first, last, INTERVAL 1 SECOND)) AS second FROM visits)
    GROUP BY second
)
SELECT CAST(second AS DATE) AS day, max(clients) AS peak_clients, arg_min(second, (-clients, second)) AS peak_at
FROM present GROUP BY ALL
