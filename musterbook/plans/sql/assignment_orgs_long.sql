-- One row per filled org column, placed in the reporting-line structure.
SELECT e.cyear, e.pers_nbr, e.start_date, e.end_date, e.org_column,
       CASE WHEN e.org_column[-2] = '_' THEN e.org_column[:-3] END AS asgngrp,
       CASE WHEN e.org_column[-2] = '_' THEN e.org_column[-1]::INT END AS seq,
       e.org_cd, l.mau_code, l.dept_code
FROM (UNPIVOT fas_assignment ON COLUMNS('also_rpt_to_|_org_cd_') INTO NAME org_column VALUE org_cd) e
LEFT JOIN org_level l ON l.cyear = e.cyear AND l.structure_type = 'RTHR' AND l.org_code = e.org_cd
