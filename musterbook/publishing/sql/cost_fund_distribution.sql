SELECT cyear, pers_nbr, org_cd_pay, fund_grp_cd, fund, wt_pct, pymt_wage_typ_amt, sum_pymt_wage_typ_amt, weight_percent,
       fund_typ, org_full_name, mau_code_pay, mau_name, dept_code_pay, dept_name, pers_id, employee_category, org_cd,
       mau_code, dept_code, capc_util_lvl, anl_sal, fte_funding_derived, gffte, egrp
FROM funded_records WHERE scope = 'census' AND regular
