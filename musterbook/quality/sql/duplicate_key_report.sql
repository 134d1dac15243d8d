SELECT table_name, cyear, key_value, count(*) AS row_count, count(DISTINCT content) AS distinct_rows
FROM (
    SELECT 'primary_assignment' AS table_name, cyear, pers_nbr::VARCHAR AS key_value, to_json(t) AS content
    FROM census_assignments t
    UNION ALL SELECT 'base_pay', cyear, pers_nbr::VARCHAR, to_json(t) FROM census_salaries t
    UNION ALL SELECT 'fas_assignment', cyear, pers_nbr::VARCHAR, to_json(t) FROM fas_assignment t
              WHERE make_date(cyear, 10, 1) BETWEEN start_date AND end_date
    UNION ALL SELECT 'crosswalk', cyear, pers_nbr::VARCHAR, to_json(t) FROM crosswalk t
    UNION ALL SELECT 'person', cyear, pers_id, to_json(t) FROM census_people t
    UNION ALL SELECT 'job_catalog', cyear, job_cd, to_json(t) FROM census_jobs t
    UNION ALL SELECT 'fund_master', cyear, fund, to_json(t) FROM census_funds t
    UNION ALL SELECT 'org_level', cyear, org_code, to_json(t) FROM org_level t WHERE structure_type = 'HR'
)
GROUP BY ALL HAVING count(*) > 1
