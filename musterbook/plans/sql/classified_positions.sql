SELECT cyear, pers_id, pers_nbr, start_date, job_cd, job_ttl, org_cd, emp_cat_cd, fac_rnk_cd, status_cd, emp_status_cd,
       ltd, prim_asgn_end_date, pay_scale_lvl_cd, capc_util_lvl, anl_sal, emp_cat_cd_1, temp_on_call,
       derived_rank_rev, org_full_name, mau_code, mau_name, dept_code, dept_name, employee_category
FROM classified_records WHERE scope = 'census'
