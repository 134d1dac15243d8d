-- Runs of consecutive years share the difference between the year and their row number.
WITH yearly AS (
    SELECT cyear, org_code, mau_code, dept_code, org_full_name FROM org_hierarchy
    QUALIFY row_number() OVER (PARTITION BY cyear, org_code
                               ORDER BY mau_code NULLS LAST, dept_code NULLS LAST, org_full_name NULLS LAST) = 1
), runs AS (
    SELECT *, cyear - row_number() OVER (PARTITION BY org_code, mau_code, dept_code, org_full_name ORDER BY cyear) AS run
    FROM yearly
)
SELECT org_code, min(cyear) AS from_cyear, max(cyear) AS to_cyear, mau_code, dept_code, org_full_name,
       max(cyear) = (SELECT max(cyear) FROM yearly) AS is_current
FROM runs GROUP BY org_code, mau_code, dept_code, org_full_name, run
