SELECT cyear, pers_id, temp_on_call = 'N' AND ltd = 'N' AND emp_status_cd = '3' AS ltdtempexlusion,
       emp_cat_cd_1 = 'F' AS acad, coalesce(anl_sal > 0, false) AS paid, capc_util_lvl, pay_scale_lvl_cd,
       coalesce(org_cd IN (SELECT org_code FROM org_master WHERE tenure_org_flag = 'Y'
                           AND cyear = (SELECT max(cyear) FROM org_master)), false) AS acadunit,
       prim_asgn_end_date IS NOT DISTINCT FROM DATE '1900-01-01' AS contenddate, start_date, pers_nbr,
       fac_staf_pos_flag = 1 AS chosen, max(deterfac) OVER (PARTITION BY cyear, pers_id) AS decided_by
FROM flagged_records WHERE fac_staff = 'Y' AND pos_num > 1
