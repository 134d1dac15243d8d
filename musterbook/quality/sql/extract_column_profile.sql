WITH documents AS (
    SELECT 'primary_assignment' AS table_name, cyear, to_json(t) AS document FROM primary_assignment t
    UNION ALL SELECT 'crosswalk', cyear, to_json(t) FROM crosswalk t
    UNION ALL SELECT 'job_catalog', cyear, to_json(t) FROM job_catalog t
    UNION ALL SELECT 'base_pay', cyear, to_json(t) FROM base_pay t
    UNION ALL SELECT 'person', cyear, to_json(t) FROM person t
    UNION ALL SELECT 'personnel_action', cyear, to_json(t) FROM personnel_action t
    UNION ALL SELECT 'education', cyear, to_json(t) FROM education t
    UNION ALL SELECT 'fas_assignment', cyear, to_json(t) FROM fas_assignment t
    UNION ALL SELECT 'org_level', cyear, to_json(t) FROM org_level t
    UNION ALL SELECT 'org_master', cyear, to_json(t) FROM org_master t
    UNION ALL SELECT 'cost_distribution', cyear, to_json(t) FROM cost_distribution t
    UNION ALL SELECT 'fund_master', cyear, to_json(t) FROM fund_master t
), profile AS (
    SELECT table_name, cyear, cell.key AS column_name, count(*) AS row_count, count(*) - count(cell.value) AS null_count,
           count(DISTINCT cell.value) AS distinct_count, count(cell.value) = 0 AS all_null
    FROM (SELECT table_name, cyear, unnest(map_entries(document::MAP(VARCHAR, VARCHAR))) AS cell FROM documents)
    WHERE cell.key <> 'cyear' GROUP BY ALL
)
SELECT p.*, coalesce(p.all_null <> before.all_null, false) AS drifted
FROM profile p
LEFT JOIN profile before
    ON before.table_name = p.table_name AND before.column_name = p.column_name AND before.cyear = p.cyear - 1
