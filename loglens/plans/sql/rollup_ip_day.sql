SELECT ip_num, CAST(start AS DATE) AS day, sum(req_count) AS req_count, max(code) AS code,
       max(region_id) AS region_id
FROM day_history GROUP BY ip_num, CAST(start AS DATE)
