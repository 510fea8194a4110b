SELECT cik, CASE WHEN ends_with(cik, '.0') THEN left(cik, length(cik) - 2) ELSE cik END AS norm_cik FROM access_log
