-- Rows and people per published table and year.
SELECT output_name, cyear, count(*) AS row_count, count(DISTINCT pers_id) AS people
FROM (
    SELECT 'person_position_job' AS output_name, cyear, pers_id FROM person_position_job
    UNION ALL SELECT 'cost_fund_distribution', cyear, pers_id FROM cost_fund_distribution
    UNION ALL SELECT 'academic_detail', cyear, pers_id FROM academic_detail
    UNION ALL SELECT 'nonacademic_fte_detail', cyear, pers_id FROM nonacademic_fte_detail
    UNION ALL SELECT 'academic_fte_by_fund_unit', cyear, person_id FROM academic_fte_by_fund_unit
    UNION ALL SELECT 'nonacademic_fte_by_fund_unit', cyear, person_id FROM nonacademic_fte_by_fund_unit
    UNION ALL SELECT 'employee_org_relation', cyear, pers_id FROM employee_org_relation
)
GROUP BY ALL
