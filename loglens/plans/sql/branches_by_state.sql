SELECT upper(trim(company, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS company, upper(trim(state, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS state,
       count(DISTINCT bname) AS n_branches
FROM branches GROUP BY upper(trim(company, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), upper(trim(state, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))
