SELECT url, split_part(split_part(url, '/', -1), '.', 1) || '.csv' AS member FROM log_archives
