WITH masked AS (
    SELECT string_split(regexp_replace(ip, '\.[^.]*$', '.0'), '.') AS p FROM access_log
    WHERE ip <> 'ip' AND regexp_full_match(regexp_replace(ip, '\.[^.]*$', '.0'), '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.0')
),
req AS (
    SELECT CAST(p[1] AS INTEGER) AS a, CAST(p[2] AS INTEGER) AS b, CAST(p[3] AS INTEGER) AS c FROM masked
    WHERE greatest(CAST(p[1] AS INTEGER), CAST(p[2] AS INTEGER), CAST(p[3] AS INTEGER)) <= 255
),
enough AS (SELECT count(*) AS total FROM req),
n24 AS (SELECT a, b, c, count(*) AS n, count(*) AS own FROM req GROUP BY a, b, c),
n16 AS (SELECT a, b, sum(n) AS n, sum(own) FILTER (WHERE own * 100 < total) AS own FROM n24, enough GROUP BY a, b),
n8 AS (SELECT a, sum(n) AS n, sum(own) FILTER (WHERE own * 100 < total) AS own FROM n16, enough GROUP BY a),
every AS (
    SELECT 24 AS prefix, concat_ws('.', a, b, c, 0) AS network, n, own FROM n24
    UNION ALL SELECT 16, concat_ws('.', a, b, 0, 0), n, own FROM n16
    UNION ALL SELECT 8, concat_ws('.', a, 0, 0, 0), n, own FROM n8
)
SELECT CAST(prefix AS INTEGER) AS prefix, network, CAST(n AS BIGINT) AS req_count, CAST(own AS BIGINT) AS own_count
FROM every, enough WHERE own * 100 >= total
