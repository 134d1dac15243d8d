-- Funding lines under the earlier rules, which covered every salaried position.
SELECT p.cyear, p.pers_id, p.pers_nbr, p.employee_category, s.fund_grp_cd, h.mau_code || h.dept_code AS cuc,
       (s.wt_pct::DECIMAL(24, 2) * p.capc_util_lvl * 0.0001)::DECIMAL(24, 9) AS fte,
       fte * CASE WHEN p.employee_category = 'Non Acad' AND s.fund = 'MSXC023271' THEN if(p.org_cd = '10070386', 0.5, 0.7)
                  ELSE if(s.fund_grp_cd = 'GF', 1.0, 0.0) END AS gffte
FROM fund_shares s
JOIN legacy_positions p ON p.cyear = s.cyear AND p.pers_nbr = s.pers_nbr
LEFT JOIN org_hierarchy h ON h.cyear = s.cyear AND h.org_code = s.org_cd_pay
WHERE p.paid
