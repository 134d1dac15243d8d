-- Every combination of an assignment in force with its holder, job, pay, status and degree.
SELECT a.cyear, x.pers_id, a.pers_nbr, a.start_date, a.end_date, a.job_cd, a.pos_nbr, a.pos_ttl, a.org_cd,
       a.emp_grp_cd, a.emp_sgrp_cd, a.asgn_typ_cd,
       CASE WHEN year(a.prim_asgn_end_date) <> 9999 THEN a.prim_asgn_end_date END AS prim_asgn_end_date,
       x.cont_svc_date, x.vstd_date, x.acum_fte_svc_mths,
       j.* EXCLUDE (job_cd, cyear, start_date, end_date),
       b.* EXCLUDE (pers_nbr, cyear, base_pay_start_date, base_pay_end_date, src_stype),
       p.* EXCLUDE (pers_id, cyear) REPLACE (coalesce(p.citizen, '1') AS citizen, coalesce(p.gender, 'M') AS gender),
       d.cert_cd, d.degree, s.emp_status_cd, coalesce(s.new_hires_act, 0) AS new_hires_act,
       s.max_actn_dt, s.max_active_date, coalesce(s.ltd, 'N') AS ltd
FROM census_assignments a
JOIN crosswalk x ON x.cyear = a.cyear AND x.pers_nbr = a.pers_nbr
JOIN census_jobs j ON j.cyear = a.cyear AND j.job_cd = a.job_cd
JOIN census_salaries b ON b.cyear = a.cyear AND b.pers_nbr = a.pers_nbr
LEFT JOIN recoded_people p ON p.cyear = a.cyear AND p.pers_id = x.pers_id
LEFT JOIN highest_degree d ON d.cyear = a.cyear AND d.pers_id = x.pers_id
LEFT JOIN employment_status s ON s.cyear = a.cyear AND s.pers_nbr = a.pers_nbr
