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
)
SELECT day, level, place, req_count, lon, lat, matched FROM located
