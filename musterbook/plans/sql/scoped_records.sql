-- Each record once for the table of everyone, and once more if it counts in the census.
WITH flagged AS (
    SELECT *, emp_cat_cd[:1] AS emp_cat_cd_1, eeo_cd[:1] AS eeo_1,
           CASE WHEN emp_sgrp_cd IN ('AC', 'AW') THEN 'Y' ELSE 'N' END AS temp_on_call,
           CASE WHEN cont_svc_date BETWEEN make_date(cyear - 1, 10, 1) AND make_date(cyear, 10, 1)
                THEN 1 ELSE 0 END AS new_hires,
           CASE WHEN pos_nbr = 99999999 OR prim_asgn_end_date IS NULL OR prim_asgn_end_date = DATE '1900-01-01'
                     OR prim_asgn_end_date >= make_date(cyear, 10, 1) THEN 'Y' ELSE 'N' END AS primasgndtfilter,
           unnest(['everyone', 'census']) AS scope
    FROM joined_records
)
SELECT *,
       CASE WHEN pers_id IS NOT NULL AND emp_cat_cd IS NOT NULL
            THEN sum(capc_util_lvl) OVER (PARTITION BY scope, cyear, pers_id, emp_cat_cd_1) END::DECIMAL(15, 2) AS cul
FROM flagged
WHERE scope = 'everyone'
   OR (emp_cat_cd_1 IN ('F', 'S', 'G') AND emp_grp_cd IS DISTINCT FROM '5' AND emp_status_cd IS NOT NULL
       AND primasgndtfilter = 'Y')
