-- Census records with the flags that pick each person's reported position.
SELECT r.* EXCLUDE (scope, primasgndtfilter),
       CASE WHEN r.emp_cat_cd_1 = 'G' THEN 'N' ELSE 'Y' END AS fac_staff,
       CASE WHEN r.pers_id IS NOT NULL
            THEN count(*) OVER (PARTITION BY r.cyear, r.pers_id, r.emp_cat_cd_1 = 'G') END AS pos_num,
       CASE WHEN fac_staff = 'Y' THEN c.deterfac END AS deterfac,
       CASE WHEN fac_staff = 'Y' AND (pos_num = 1 OR c.deterfac IS NOT NULL) THEN 1 ELSE 0 END AS fac_staf_pos_flag,
       CASE WHEN fac_staf_pos_flag = 1 AND temp_on_call = 'N' AND ltd = 'N' AND emp_status_cd = '3'
            THEN 'Y' ELSE 'N' END AS ipeds_flag
FROM classified_records r
LEFT JOIN position_choices c
    ON c.ordering = 'present' AND c.cyear = r.cyear AND c.pers_id = r.pers_id AND c.pers_nbr = r.pers_nbr
WHERE r.scope = 'census'
