SELECT ip_num, lpad(CAST(ip_num AS VARCHAR), 10, '0') AS sort_key FROM day_history
