WITH RECURSIVE req AS (
    SELECT m AS ip, CASE WHEN regexp_full_match(m, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}') AND list_bool_and(list_transform(string_split(m, '.'), lambda x: CAST(x AS INTEGER) <= 255)) THEN CAST(string_split(m, '.')[1] AS BIGINT) * 16777216 + CAST(string_split(m, '.')[2] AS BIGINT) * 65536 + CAST(string_split(m, '.')[3] AS BIGINT) * 256 + CAST(string_split(m, '.')[4] AS BIGINT) END AS ip_num, CAST(ts AS DATE) AS date, ts, cik, code, crawler
    FROM (
        SELECT CASE WHEN strpos(ip, '.') > 0 THEN regexp_replace(ip, '\.[^.]*$', '.0') ELSE ip END AS m, try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') AS ts, CASE WHEN ends_with(cik, '.0') THEN left(cik, length(cik) - 2) ELSE cik END AS cik, TRY_CAST(trunc(TRY_CAST(code AS DOUBLE)) AS INTEGER) AS code, CASE TRY_CAST(crawler AS DOUBLE) WHEN 1 THEN true WHEN 0 THEN false END AS crawler
        FROM access_log
        WHERE ip IS DISTINCT FROM 'ip'
    )
),
visits AS (SELECT DISTINCT ip, cik FROM req WHERE ip IS NOT NULL AND cik IS NOT NULL),
kept AS (
    SELECT ip, cik FROM visits
    WHERE ip IN (SELECT ip FROM visits GROUP BY ip HAVING count(*) <= 1000)
),
edges AS (
SELECT a.cik AS cik_a, b.cik AS cik_b, count(*) AS n_ips
FROM kept a JOIN kept b ON a.ip = b.ip AND a.cik < b.cik
GROUP BY a.cik, b.cik
),
links AS (SELECT cik_a AS u, cik_b AS v FROM edges UNION ALL SELECT cik_b, cik_a FROM edges),
reach(node, other) AS (
    SELECT DISTINCT u, u FROM links
    UNION
    SELECT l.v, r.other FROM reach r JOIN links l ON r.node = l.u
),
comp AS (SELECT node AS cik, min(other) AS component FROM reach GROUP BY node)
SELECT cik, component, count(*) OVER (PARTITION BY component) AS size FROM comp
