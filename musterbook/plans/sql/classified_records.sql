-- Ranked records with their owning unit and employee category.
SELECT r.*, h.* EXCLUDE (cyear, org_code, org_type),
       CASE emp_cat_cd_1
           WHEN 'G' THEN 'Grad Asst'
           WHEN 'S' THEN 'Non Acad'
           WHEN 'F' THEN CASE
               WHEN status_cd IN ('TENR', 'TPRO') THEN 'Tenure Sys'
               WHEN status_cd NOT LIKE '%E' THEN 'Cont Staff'
               WHEN derived_rank_rev IS NOT NULL AND emp_cat_cd IN ('FMM', 'FFF', 'FXE', 'FHF', 'FFT') THEN 'Fix Fac'
               ELSE 'Fix Staff' END
       END AS employee_category
FROM ranked_records r LEFT JOIN org_hierarchy h ON h.cyear = r.cyear AND h.org_code = r.org_cd
