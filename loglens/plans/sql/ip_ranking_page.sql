WITH latest AS (
    SELECT ip, cik, start, req_count, region_id, batch_id
    FROM request_counts
    QUALIFY row_number() OVER (
        PARTITION BY ip, cik, start ORDER BY batch_id DESC, req_count DESC, region_id DESC NULLS LAST
    ) = 1
),
totals AS (SELECT ip, sum(req_count) AS req_count FROM latest WHERE ip IS NOT NULL GROUP BY ip),
ranked AS (SELECT row_number() OVER (ORDER BY req_count DESC, ip) AS position, ip, req_count FROM totals),
page AS (SELECT * FROM ranked WHERE position <= 10)
SELECT 0 AS page,
       coalesce(list(ip ORDER BY position) FILTER (WHERE position <= 5), []) AS name1,
       coalesce(list(CAST(req_count AS DOUBLE) ORDER BY position) FILTER (WHERE position <= 5), []) AS value1,
       coalesce(list(ip ORDER BY position) FILTER (WHERE position > 5), []) AS name2,
       coalesce(list(CAST(req_count AS DOUBLE) ORDER BY position) FILTER (WHERE position > 5), []) AS value2
FROM page
