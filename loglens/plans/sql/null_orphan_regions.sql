SELECT d.ip_num, d.start, d.req_count, d.code,
       CASE WHEN d.region_id IN (SELECT region_id FROM ip_ranges) THEN d.region_id END AS region_id
FROM day_history d
