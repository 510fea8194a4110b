SELECT code, TRY_CAST(trunc(TRY_CAST(code AS DOUBLE)) AS INTEGER) AS status FROM access_log
