WITH req AS (
    SELECT try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') AS ts,
           CASE TRY_CAST(crawler AS DOUBLE) WHEN 1 THEN true WHEN 0 THEN false END AS crawler
    FROM access_log
    WHERE ip IS DISTINCT FROM 'ip'
)
SELECT CAST(ts AS DATE) AS day, count(*) AS requests, count(*) FILTER (WHERE crawler) AS crawler_requests,
       count(*) FILTER (WHERE crawler) / count(*) AS crawler_share
FROM req WHERE ts IS NOT NULL GROUP BY CAST(ts AS DATE)
