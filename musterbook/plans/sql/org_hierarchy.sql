-- Each org's rows from the first source that knows it.
SELECT * EXCLUDE (priority) FROM (
    SELECT cyear, org_code, org_full_name, org_type, mau_code, mau_name, dept_code, dept_name, 1 AS priority
    FROM org_level WHERE structure_type = 'HR'
    UNION ALL
    SELECT o.cyear, o.org_code, o.org_full_name, o.org_type, o.mau, m.org_full_name, o.dept, d.org_full_name, 2
    FROM org_master o
    LEFT JOIN org_master m ON m.cyear = o.cyear AND m.org_type = 'MAU' AND m.org_ref_code = o.mau
    LEFT JOIN org_master d ON d.cyear = o.cyear AND d.org_type = 'DP' AND d.org_ref_code = o.dept
    WHERE o.struct_type = 'HR'
)
QUALIFY rank() OVER (PARTITION BY cyear, org_code ORDER BY priority) = 1
