-- The winner among a person's several faculty and staff rows, under the present and the earlier order.
-- The rows are narrowed one criterion at a time; every criterion is scored so that higher is better.
WITH RECURSIVE scored AS (
    SELECT cyear, pers_id, pers_nbr, count(*) OVER (PARTITION BY cyear, pers_id) AS remaining,
           MAP {'LTDTempexlusion': (temp_on_call = 'N' AND ltd = 'N' AND emp_status_cd = '3')::HUGEINT,
                'Acad': (emp_cat_cd_1 = 'F')::HUGEINT,
                'paid': coalesce(anl_sal > 0, false)::HUGEINT,
                'capc_util_lvl': (capc_util_lvl::DECIMAL(18, 2) * 100)::HUGEINT,
                'pay_scale_lvl_cd': CASE WHEN pay_scale_lvl_cd IS NOT NULL
                                         THEN dense_rank() OVER (ORDER BY pay_scale_lvl_cd) END,
                'acadunit': coalesce(org_cd IN (SELECT org_code FROM org_master WHERE tenure_org_flag = 'Y'
                                                AND cyear = (SELECT max(cyear) FROM org_master)), false)::HUGEINT,
                'ContEndDate': coalesce(prim_asgn_end_date = DATE '1900-01-01', false)::HUGEINT,
                'start_date': DATE '2000-01-01' - start_date,
                'pers_nbr': -pers_nbr::HUGEINT} AS scores
    FROM classified_records
    WHERE scope = 'census' AND emp_cat_cd_1 IN ('F', 'S') AND pers_id IS NOT NULL
), narrowed AS (
    SELECT ordering, cyear, pers_id, pers_nbr, scores, remaining, 0 AS step,
           CASE ordering WHEN 'present' THEN ['LTDTempexlusion', 'Acad'] ELSE ['Acad', 'LTDTempexlusion'] END
               || map_keys(scores)[3:] AS criteria
    FROM (SELECT *, unnest(['present', 'earlier']) AS ordering FROM scored WHERE remaining > 1)
    UNION ALL
    SELECT ordering, cyear, pers_id, pers_nbr, scores, count(*) OVER (PARTITION BY ordering, cyear, pers_id),
           step + 1, criteria
    FROM (
        SELECT *, scores[criteria[step + 1]] AS score FROM narrowed WHERE remaining > 1 AND step < 9
        QUALIFY score = max(score) OVER (PARTITION BY ordering, cyear, pers_id)
    )
)
SELECT DISTINCT ordering, cyear, pers_id, pers_nbr, criteria[step] AS deterfac
FROM narrowed WHERE remaining = 1 OR step = 9
