SELECT cyear, mau_code, count(*) AS positions, sum(COLUMNS('^(retire_elig|fixterm_exp|ar[1-8])$'))::BIGINT
FROM academic_records GROUP BY cyear, mau_code
