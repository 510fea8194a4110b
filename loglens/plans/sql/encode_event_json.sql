SELECT '{' || concat_ws(',',
        CASE WHEN ip IS NOT NULL THEN '"ip":' || to_json(ip) END,
        CASE WHEN date IS NOT NULL THEN '"date":' || to_json(date) END,
        CASE WHEN time IS NOT NULL THEN '"time":' || to_json(time) END,
        CASE WHEN cik IS NOT NULL THEN '"cik":' || to_json(cik) END,
        CASE WHEN code IS NOT NULL THEN '"code":' || to_json(code) END) || '}' AS value
FROM (SELECT CASE WHEN strpos(ip, '.') > 0 THEN regexp_replace(ip, '\.[^.]*$', '.0') ELSE ip END AS ip, date, time, CASE WHEN ends_with(cik, '.0') THEN left(cik, length(cik) - 2) ELSE cik END AS cik, code FROM access_log WHERE ip IS DISTINCT FROM 'ip')
