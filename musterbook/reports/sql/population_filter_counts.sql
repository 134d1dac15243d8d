SELECT cyear, active, primasgndtfilter, emp_cat_cd_1, count(*) AS positions,
       count(*) FILTER (salaryflag = 'Y') AS salaried, count(*) - count(derived_rank_rev) AS unranked,
       max(hrly_rate) AS max_hrly_rate
FROM all_employee_positions GROUP BY ALL
