SELECT ip, date, time, zone, cik, accession, extention, code, size, idx, norefer, noagent, find, crawler, browser
FROM access_log WHERE ip IS DISTINCT FROM 'ip'
