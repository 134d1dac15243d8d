WITH level AS (
    SELECT cyear, org_code, list_sort(list(DISTINCT [mau_code, dept_code])) AS l
    FROM org_level WHERE structure_type = 'HR' GROUP BY ALL
), master AS (
    SELECT cyear, org_code, list_sort(list(DISTINCT [mau, dept])) AS m FROM org_master WHERE struct_type = 'HR' GROUP BY ALL
)
SELECT cyear, org_code,
       CASE WHEN m IS NULL THEN 'level_only' WHEN l IS NULL THEN 'master_only'
            WHEN l IS NOT DISTINCT FROM m THEN 'agree' ELSE 'conflict' END AS outcome,
       coalesce(len(l), 0) AS level_placements, coalesce(len(m), 0) AS master_placements,
       len(list_distinct(list_concat(l, m))) AS all_placements
FROM level FULL JOIN master USING (cyear, org_code)
