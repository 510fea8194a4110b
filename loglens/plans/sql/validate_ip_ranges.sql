SELECT region_id, 'inverted' AS rule, CAST(NULL AS BIGINT) AS other_region_id FROM ip_ranges WHERE lo > hi
UNION ALL
SELECT a.region_id, 'overlap' AS rule, b.region_id AS other_region_id
FROM ip_ranges a JOIN ip_ranges b
  ON a.lo <= a.hi AND b.lo <= b.hi AND a.hi >= b.lo AND b.hi >= a.lo
 AND (a.lo < b.lo OR (a.lo = b.lo AND a.region_id < b.region_id))
