SELECT cyear, pers_nbr, start_date, end_date, org_column, org_cd, dept_code
FROM assignment_orgs_long WHERE mau_code IS NULL AND end_date >= make_date(cyear, 10, 1)
