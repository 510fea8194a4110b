SELECT 'D' AS op, TIMESTAMP '2017-06-24 00:00:00' AS at, 'archiver' AS actor,
       ip_num, start, req_count, code, region_id
FROM day_history WHERE start < TIMESTAMPTZ '2017-06-24 00:00:00+00'
