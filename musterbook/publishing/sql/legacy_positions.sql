-- Census positions under the earlier rules, with their category and whether they were reported.
WITH classified AS (
    SELECT r.*, max_actn_dt IS NULL AND temp_on_call = 'N' AS regular, coalesce(anl_sal > 0, false) AS paid,
           CASE WHEN r.cyear = 2011 AND job_cd IN ('20001600', '20001601') THEN 4
                ELSE greatest(if(count(r.fac_rnk_cd) OVER (PARTITION BY r.cyear) > 0, by_code, by_title), a.highest)
           END AS rank,
           CASE WHEN emp_cat_cd_1 = 'G' THEN 'Grad Asst' WHEN emp_cat_cd_1 = 'S' THEN 'Non Acad'
                WHEN status_cd IN ('TENR', 'TPRO') THEN 'Tenure Sys' WHEN status_cd NOT LIKE '%E' THEN 'Cont Staff'
                WHEN rank IS NOT NULL THEN 'Fix Fac' ELSE 'Fix Staff' END AS employee_category,
           coalesce(org_cd IN (SELECT org_code FROM org_master WHERE tenure_org_flag = 'Y'
                               AND cyear = (SELECT max(cyear) FROM org_master)), false) AS acadunit
    FROM scoped_records r
    JOIN job_ranks k ON k.job_ttl IS NOT DISTINCT FROM r.job_ttl AND k.fac_rnk_cd IS NOT DISTINCT FROM r.fac_rnk_cd
    LEFT JOIN (SELECT cyear, pers_nbr, nullif(max(derived_rnk_bc), 0) AS highest FROM additional_ranks GROUP BY ALL) a
        ON a.cyear = r.cyear AND a.pers_nbr = r.pers_nbr
    LEFT JOIN org_hierarchy h ON h.cyear = r.cyear AND h.org_code = r.org_cd
    WHERE scope = 'census' AND coalesce(nullif(prim_asgn_end_date, DATE '1900-01-01') >= make_date(r.cyear, 10, 1), true)
), ordered AS (
    -- A null value leaves no winner if another row was still level with it at that point.
    SELECT *,
           (capc_util_lvl IS NULL AND count(*) OVER (PARTITION BY cyear, pers_id, emp_cat_cd_1, regular, paid) > 1)
           OR (pay_scale_lvl_cd IS NULL
               AND count(*) OVER (PARTITION BY cyear, pers_id, emp_cat_cd_1, regular, paid, capc_util_lvl) > 1) AS undecided
    FROM classified
)
SELECT *,
       regular AND emp_status_cd = '3' AND emp_cat_cd_1 <> 'G' AND pers_nbr = first(if(undecided, NULL, pers_nbr)) OVER (
           PARTITION BY cyear, pers_id, emp_cat_cd_1 = 'G'
           ORDER BY emp_cat_cd_1, regular DESC, paid DESC, capc_util_lvl DESC NULLS LAST, pay_scale_lvl_cd DESC NULLS LAST,
                    acadunit DESC, prim_asgn_end_date IS DISTINCT FROM DATE '1900-01-01', start_date, pers_nbr
       ) AS reported
FROM ordered
