SELECT ip, CASE WHEN strpos(ip, '.') > 0 THEN regexp_replace(ip, '\.[^.]*$', '.0') ELSE ip END AS masked_ip FROM access_log
