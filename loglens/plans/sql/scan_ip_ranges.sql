SELECT region_id, lo, hi, country, state, city FROM ip_ranges
