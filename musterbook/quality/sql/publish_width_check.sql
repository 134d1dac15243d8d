-- JSON tells the bigint columns from the text ones only by name; dates and numbers are left out.
WITH cells AS (
    SELECT cyear, unnest(map_entries(to_json(t)::MAP(VARCHAR, VARCHAR)), recursive := true)
    FROM (
        SELECT * EXCLUDE (start_date, end_date, prim_asgn_end_date, cont_svc_date, vstd_date, birth_date,
                          tenure_cont_sys_entr_date, tenure_cont_status_grant_date, max_actn_dt, max_active_date,
                          acum_fte_svc_mths, capc_util_lvl, anl_sal, hrly_rate, cul, age, new_hires, new_hires_act,
                          fac_rnk, derived_rnk_bc, derived_rank_rev, fac_staf_pos_flag)
        FROM person_position_job
    ) t
), sizes AS (
    SELECT cyear, key AS column_name, key IN ('pers_nbr', 'pos_nbr', 'pos_num') AS numeric,
           if(numeric, TRY_CAST(value AS BIGINT), length(value)) AS size
    FROM cells WHERE key <> 'cyear'
)
SELECT cyear, column_name, if(numeric, 'int', 'varchar(255)') AS target_type, max(size) AS largest,
       count(*) FILTER (if(numeric, size NOT BETWEEN -2147483648 AND 2147483647, size > 255)) AS misfits
FROM sizes GROUP BY cyear, column_name, numeric
