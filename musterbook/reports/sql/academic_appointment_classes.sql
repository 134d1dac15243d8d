SELECT cyear, statc, count(*) AS positions, count(DISTINCT pers_id) AS people, sum(anl_sal)::DECIMAL(22, 2) AS salary_total
FROM academic_records GROUP BY ALL
