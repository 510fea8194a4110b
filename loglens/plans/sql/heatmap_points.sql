WITH placed AS (
    SELECT day, country, state, req_count,
           CASE WHEN country IS NOT DISTINCT FROM 'United States of America' THEN 'state' ELSE 'country' END AS level,
           CASE WHEN country IS NOT DISTINCT FROM 'United States of America' THEN state ELSE country END AS place
    FROM geo_counts
),
gaz AS (
    SELECT level, name, lon, lat FROM places
    QUALIFY row_number() OVER (PARTITION BY level, name ORDER BY seq DESC) = 1
),
located AS (
    SELECT p.*, g.lon, g.lat, g.name IS NOT NULL AS matched
    FROM placed p LEFT JOIN gaz g ON g.level = p.level AND g.name = p.place
),
totals AS (SELECT level, place, sum(req_count) AS req_count FROM placed GROUP BY level, place)
SELECT t.level, t.place, t.req_count,
       CASE WHEN g.name IS NOT NULL THEN t.place ELSE 'United States of America' END AS name,
       CASE WHEN g.name IS NOT NULL THEN [g.lon, g.lat, CAST(t.req_count AS DOUBLE)]
            ELSE [-73.343806, 45.013027, CAST(t.req_count AS DOUBLE)] END AS value
FROM totals t LEFT JOIN gaz g ON g.level = t.level AND g.name = t.place
