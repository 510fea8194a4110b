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
lines AS (
    SELECT day, list_sort(list({
        'from_name': CASE WHEN matched THEN place ELSE 'United States of America' END,
        'to_name': 'New York',
        'coords': CASE WHEN matched THEN [[lon, lat], [-73.343806, 45.013027]]
                       ELSE [[-95.712891, 37.09024], [-73.343806, 45.013027]] END
    })) AS lines
    FROM located GROUP BY day
),
markers AS (
    SELECT day, list_sort(list({'name': place, 'value': [lon, lat]}) FILTER (WHERE matched)) AS markers,
           CAST(median(req_count) FILTER (WHERE matched) * 2 AS DOUBLE) AS symbol_size
    FROM located GROUP BY day
)
SELECT l.day, l.lines, coalesce(m.markers, []) AS markers, m.symbol_size,
       {'name': 'New York', 'value': [-73.343806, 45.013027]} AS hub
FROM lines l JOIN markers m ON l.day = m.day
