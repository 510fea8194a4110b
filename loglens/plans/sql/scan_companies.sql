SELECT cik, min(name) AS company FROM companies GROUP BY cik
