SELECT 'day_history' AS source, region_id, count(*) AS n_rows FROM day_history
WHERE region_id IS NOT NULL AND region_id NOT IN (SELECT region_id FROM ip_ranges) GROUP BY region_id
UNION ALL
SELECT 'week_history' AS source, region_id, count(*) AS n_rows FROM week_history
WHERE region_id IS NOT NULL AND region_id NOT IN (SELECT region_id FROM ip_ranges) GROUP BY region_id
