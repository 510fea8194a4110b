WITH per_key AS (
    SELECT ip_num, start, count(*) AS n,
           count(*) FILTER (WHERE ip_num IS NULL) AS n_ip_num,
           count(*) FILTER (WHERE start IS NULL) AS n_start,
           count(*) FILTER (WHERE req_count IS NULL) AS n_req_count
    FROM day_history GROUP BY ip_num, start
)
SELECT ip_num, start, 'duplicate_key' AS rule, n AS n_rows FROM per_key WHERE n > 1
UNION ALL SELECT ip_num, start, 'null_ip_num', n_ip_num FROM per_key WHERE n_ip_num > 0
UNION ALL SELECT ip_num, start, 'null_start', n_start FROM per_key WHERE n_start > 0
UNION ALL SELECT ip_num, start, 'null_req_count', n_req_count FROM per_key WHERE n_req_count > 0
