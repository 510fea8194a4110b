WITH latest AS (
    SELECT ip, cik, start, req_count, region_id, batch_id
    FROM request_counts
    QUALIFY row_number() OVER (
        PARTITION BY ip, cik, start ORDER BY batch_id DESC, req_count DESC, region_id DESC NULLS LAST
    ) = 1
)
SELECT count(DISTINCT ip) AS n_rows, CAST(ceil(count(DISTINCT ip) / 10) AS BIGINT) AS n_pages FROM latest
