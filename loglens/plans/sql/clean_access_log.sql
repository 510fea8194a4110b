WITH req AS (
    SELECT m AS ip, CASE WHEN regexp_full_match(m, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}') AND list_bool_and(list_transform(string_split(m, '.'), lambda x: CAST(x AS INTEGER) <= 255)) THEN CAST(string_split(m, '.')[1] AS BIGINT) * 16777216 + CAST(string_split(m, '.')[2] AS BIGINT) * 65536 + CAST(string_split(m, '.')[3] AS BIGINT) * 256 + CAST(string_split(m, '.')[4] AS BIGINT) END AS ip_num, CAST(ts AS DATE) AS date, ts, cik, code, crawler
    FROM (
        SELECT CASE WHEN strpos(ip, '.') > 0 THEN regexp_replace(ip, '\.[^.]*$', '.0') ELSE ip END AS m, try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') AS ts, CASE WHEN ends_with(cik, '.0') THEN left(cik, length(cik) - 2) ELSE cik END AS cik, TRY_CAST(trunc(TRY_CAST(code AS DOUBLE)) AS INTEGER) AS code, CASE TRY_CAST(crawler AS DOUBLE) WHEN 1 THEN true WHEN 0 THEN false END AS crawler
        FROM access_log
        WHERE ip IS DISTINCT FROM 'ip'
    )
)
SELECT ip, ip_num, date, ts, cik, code, crawler FROM req WHERE ip_num IS NOT NULL AND ts IS NOT NULL
