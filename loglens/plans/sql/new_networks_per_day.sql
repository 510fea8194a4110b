WITH req AS (
    SELECT CASE WHEN strpos(ip, '.') > 0 THEN regexp_replace(ip, '\.[^.]*$', '.0') ELSE ip END AS ip,
           try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') AS ts
    FROM access_log
    WHERE ip IS DISTINCT FROM 'ip'
),
first_seen AS (SELECT ip, min(CAST(ts AS DATE)) AS day FROM req WHERE ts IS NOT NULL AND ip IS NOT NULL GROUP BY ip)
SELECT day, count(*) AS new_networks FROM first_seen GROUP BY day
