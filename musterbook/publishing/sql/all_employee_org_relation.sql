SELECT t.* EXCLUDE (scope), p.org_cd_pay AS payorg, p.fund, p.fund_grp_cd, p.wt_pct,
       h.* EXCLUDE (cyear, org_code), 'HR' AS structure_type
FROM org_ties t
LEFT JOIN (
    SELECT cyear, pers_nbr, org_cd_pay, fund, fund_grp_cd, sum(wt_pct)::DECIMAL(15, 2) AS wt_pct
    FROM funded_records WHERE scope = 'everyone' GROUP BY ALL
) p ON p.cyear = t.cyear AND p.pers_nbr = t.pers_nbr AND p.org_cd_pay = t.org_cd
JOIN org_hierarchy h ON h.cyear = t.cyear AND h.org_code = t.org_cd
WHERE t.scope = 'everyone'
