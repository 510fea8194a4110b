SELECT ip, masked_ip, CASE WHEN regexp_full_match(masked_ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}') AND list_bool_and(list_transform(string_split(masked_ip, '.'), lambda x: CAST(x AS INTEGER) <= 255)) THEN CAST(string_split(masked_ip, '.')[1] AS BIGINT) * 16777216 + CAST(string_split(masked_ip, '.')[2] AS BIGINT) * 65536 + CAST(string_split(masked_ip, '.')[3] AS BIGINT) * 256 + CAST(string_split(masked_ip, '.')[4] AS BIGINT) END AS ip_num
FROM (SELECT ip, CASE WHEN strpos(ip, '.') > 0 THEN regexp_replace(ip, '\.[^.]*$', '.0') ELSE ip END AS masked_ip FROM access_log)
