SELECT cyear, pers_id, pers_nbr, emp_cat_cd, status_cd, derived_rank_rev, employee_category, on_term::INT AS by_status,
       (emp_cat_cd IN ('FMM', 'FFF', 'FXE', 'FHF', 'FNF') AND statc <> 'FW')::INT AS by_category
FROM academic_records WHERE derived_rank_rev IS NOT NULL AND by_status <> by_category
