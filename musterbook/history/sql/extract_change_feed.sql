WITH versions AS (
    SELECT cyear, pers_nbr, src_stype, base_pay_start_date, max(anl_sal) AS salary,
           list_sort(list(DISTINCT json_array(base_pay_end_date, pay_scale_typ_cd, pay_scale_grp_cd, pay_scale_lvl_cd,
                                              capc_util_lvl, anl_sal, hrly_rate)::VARCHAR)) AS content
    FROM base_pay GROUP BY ALL
), changes AS (
    SELECT coalesce(n.cyear, o.cyear + 1) AS cyear, coalesce(n.pers_nbr, o.pers_nbr) AS pers_nbr,
           coalesce(n.src_stype, o.src_stype) AS src_stype,
           coalesce(n.base_pay_start_date, o.base_pay_start_date) AS base_pay_start_date,
           CASE WHEN o.cyear IS NULL THEN 'insert' WHEN n.cyear IS NULL THEN 'delete' ELSE 'update' END AS change_type,
           o.salary AS old_anl_sal, n.salary AS new_anl_sal
    FROM versions n
    FULL JOIN versions o ON o.cyear + 1 = n.cyear AND o.pers_nbr = n.pers_nbr
        AND o.src_stype IS NOT DISTINCT FROM n.src_stype AND o.base_pay_start_date = n.base_pay_start_date
    WHERE o.content IS DISTINCT FROM n.content
)
SELECT * FROM changes WHERE cyear IN (SELECT cyear FROM base_pay) AND cyear - 1 IN (SELECT cyear FROM base_pay)
