SELECT cyear, pers_id, pers_nbr, r.org_cd, r.mau_code, r.dept_code, owner_org, tenure_org, also_reports_to_org,
       payer_org, fund, wt_pct, p.org_cd AS home_org_cd, name, job_ttl, employee_category, rank_name,
       capc_util_lvl, anl_sal, ipeds_flag
FROM employee_org_relation r JOIN person_position_job p USING (cyear, pers_id, pers_nbr)
