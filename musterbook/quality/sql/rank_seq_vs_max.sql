WITH positions AS (
    SELECT cyear, pers_nbr,
           CASE WHEN count(j.fac_rnk_cd) OVER (PARTITION BY cyear) > 0 THEN by_code ELSE by_title END AS primary_rank
    FROM census_assignments JOIN census_jobs j USING (cyear, job_cd) JOIN employment_status USING (cyear, pers_nbr)
    JOIN job_ranks k ON k.job_ttl IS NOT DISTINCT FROM j.job_ttl AND k.fac_rnk_cd IS NOT DISTINCT FROM j.fac_rnk_cd
    WHERE emp_status_cd IS NOT NULL AND emp_cat_cd[:1] IN ('F', 'S', 'G') AND emp_grp_cd IS DISTINCT FROM '5'
      AND coalesce(nullif(prim_asgn_end_date, DATE '1900-01-01') >= make_date(cyear, 10, 1), true)
), slots AS (
    SELECT cyear, pers_nbr, derived_rnk AS first_additional_rank,
           max(derived_rnk) OVER (PARTITION BY cyear, pers_nbr) AS highest_additional_rank
    FROM additional_ranks WHERE derived_rnk IS NOT NULL AND derived_rnk_bc IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY cyear, pers_nbr ORDER BY seq) = 1
)
SELECT *, coalesce(primary_rank, first_additional_rank) AS rank_by_sequence,
       greatest(primary_rank, highest_additional_rank) AS rank_by_max
FROM positions JOIN slots USING (cyear, pers_nbr)
WHERE rank_by_sequence <> rank_by_max
