WITH latest AS (
    SELECT ip, cik, start, req_count, region_id, batch_id
    FROM request_counts
    QUALIFY row_number() OVER (
        PARTITION BY ip, cik, start ORDER BY batch_id DESC, req_count DESC, region_id DESC NULLS LAST
    ) = 1
)
SELECT l.ip, l.cik, l.start, l.req_count, l.region_id, r.country, r.state
FROM latest l LEFT JOIN ip_ranges r ON l.region_id = r.region_id
