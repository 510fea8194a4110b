SELECT level, name, lon, lat FROM places
QUALIFY row_number() OVER (PARTITION BY level, name ORDER BY seq DESC) = 1
