SELECT country, state, req_count FROM geo_counts
