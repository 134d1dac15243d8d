-- Rows and people per table and year under the earlier rules.
WITH ties AS (
    SELECT cyear, pers_id, pers_nbr, unnest([org_cd, tenure_cont_grant_dept]) AS org_code FROM legacy_positions
    UNION
    SELECT cyear, pers_id, pers_nbr, org_cd_pay FROM legacy_positions JOIN fund_shares USING (cyear, pers_nbr)
    UNION
    SELECT cyear, pers_id, pers_nbr, org_cd FROM crosswalk JOIN assignment_orgs_long USING (cyear, pers_nbr)
    WHERE make_date(cyear, 10, 1) BETWEEN start_date AND end_date
)
SELECT output_name, cyear, count(*) AS row_count, count(DISTINCT pers_id) AS people
FROM (
    SELECT 'person_position_job' AS output_name, cyear, pers_id FROM legacy_positions
    UNION ALL
    SELECT 'cost_fund_distribution', cyear, pers_id FROM legacy_funding
    UNION ALL
    SELECT 'academic_detail', cyear, pers_id FROM legacy_positions
    WHERE emp_cat_cd_1 = 'F' AND paid AND regular AND asgn_typ_cd IS DISTINCT FROM '4'
      AND coalesce(emp_sgrp_cd, '') NOT IN ('AT', 'AS', 'B4', 'AC', 'A1', 'AW', 'AD', 'AX', 'B7', 'B8')
    UNION ALL
    SELECT 'nonacademic_fte_detail', cyear, pers_id FROM legacy_funding WHERE employee_category = 'Non Acad'
    UNION ALL
    SELECT if(employee_category = 'Non Acad', 'nonacademic_fte_by_fund_unit', 'academic_fte_by_fund_unit'), cyear, pers_id
    FROM (SELECT DISTINCT * EXCLUDE (gffte) FROM legacy_funding WHERE pers_id || cuc IS NOT NULL AND fte IS NOT NULL)
    UNION ALL
    SELECT 'employee_org_relation', cyear, pers_id
    FROM ties JOIN org_hierarchy USING (cyear, org_code)
    LEFT JOIN (SELECT DISTINCT cyear, pers_nbr, org_cd_pay AS org_code, fund FROM fund_shares)
        USING (cyear, pers_nbr, org_code)
    WHERE pers_id IS NOT NULL
)
GROUP BY ALL
