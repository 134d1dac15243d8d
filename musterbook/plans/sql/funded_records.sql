-- Fund shares of salaried records with their FTE; only the regular ones are published for the census.
SELECT r.* EXCLUDE (org_full_name, mau_name, dept_name), s.* EXCLUDE (cyear, pers_nbr),
       h.org_full_name, h.mau_code AS mau_code_pay, h.mau_name, h.dept_code AS dept_code_pay, h.dept_name,
       r.ltd = 'N' AND r.temp_on_call = 'N' AS regular,
       (s.wt_pct::DECIMAL(24, 2) * r.capc_util_lvl * 0.0001)::DECIMAL(24, 9) AS fte_funding_derived,
       CASE WHEN r.employee_category = 'Non Acad' AND s.fund = 'MSXC023271'
            THEN CASE WHEN r.org_cd = '10070386' THEN 0.5 ELSE 0.7 END END AS shared_part,
       CASE WHEN shared_part IS NOT NULL OR s.fund_grp_cd = 'GF' THEN fte_funding_derived * coalesce(shared_part, 1.0)
            ELSE 0 END::DECIMAL(24, 9) AS gffte,
       coalesce((MAP {'Grad Asst': 'ga', 'Tenure Sys': 'ts', 'Fix Fac': 'or', 'Fix Staff': 'fts',
                      'Cont Staff': 'cs'})[r.employee_category], 'fy') AS egrp
FROM fund_shares s
JOIN classified_records r ON r.cyear = s.cyear AND r.pers_nbr = s.pers_nbr
LEFT JOIN org_hierarchy h ON h.cyear = s.cyear AND h.org_code = s.org_cd_pay
WHERE r.anl_sal > 0
