SELECT ip, cik, start, req_count, region_id, batch_id FROM request_counts
