WITH moved AS (
    SELECT ip_num, CAST(start AS DATE) AS day, sum(req_count) AS req_count, max(code) AS code,
           max(region_id) AS region_id
    FROM day_history WHERE start < TIMESTAMPTZ '2017-06-24 00:00:00+00'
    GROUP BY ip_num, CAST(start AS DATE)
)
SELECT ip_num, day, req_count, code, region_id FROM week_history
WHERE day NOT IN (SELECT day FROM moved)
UNION ALL
SELECT ip_num, day, req_count, code, region_id FROM moved
