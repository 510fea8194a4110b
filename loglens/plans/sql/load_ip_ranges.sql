WITH upright AS (SELECT * FROM ip_ranges WHERE lo <= hi),
points AS (SELECT lo AS p FROM upright UNION SELECT hi + 1 FROM upright),
pieces AS (SELECT p AS lo, lead(p) OVER (ORDER BY p) - 1 AS hi FROM points),
won AS (
    SELECT s.lo, s.hi, r.region_id, r.country, r.state, r.city
    FROM pieces s JOIN upright r ON s.lo BETWEEN r.lo AND r.hi
    QUALIFY row_number() OVER (PARTITION BY s.lo ORDER BY r.lo DESC, r.region_id) = 1
),
marked AS (SELECT *, lag(hi) OVER (PARTITION BY region_id ORDER BY lo) + 1 IS DISTINCT FROM lo AS opens FROM won),
numbered AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY region_id ORDER BY lo) AS run FROM marked)
SELECT min(lo) AS lo, max(hi) AS hi, region_id, country, state, city FROM numbered GROUP BY region_id, country, state, city, run
