SELECT 'ip_ranges' AS "table", count(*) AS n_rows FROM ip_ranges
UNION ALL SELECT 'branches', count(*) FROM branches
UNION ALL SELECT 'companies', count(*) FROM companies
UNION ALL SELECT 'day_history', count(*) FROM day_history
UNION ALL SELECT 'week_history', count(*) FROM week_history
