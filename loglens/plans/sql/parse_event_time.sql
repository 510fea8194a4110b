SELECT date, time, try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') AS ts FROM access_log
