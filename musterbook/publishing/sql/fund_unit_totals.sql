-- FTE summed per appointment, paying unit, fund group and size of the funding line.
SELECT cyear, pers_id AS person_id, pers_nbr AS personnel_number, mau_code_pay || dept_code_pay AS cuc,
       fund_grp_cd AS fund_group, employee_category, fte_funding_derived, mau_code_pay || dept_code_pay || '00' AS ncuc,
       'Y' AS current_assignment, egrp,
       sum(fte_funding_derived)::DECIMAL(24, 9) AS af, sum(gffte)::DECIMAL(24, 9) AS gf
FROM cost_fund_distribution
WHERE pers_id || mau_code_pay || dept_code_pay IS NOT NULL AND fte_funding_derived IS NOT NULL
GROUP BY ALL
