-- Records with their job's rank, their first additional rank, and the rank that results.
WITH by_job AS (
    SELECT r.*,
           CASE WHEN count(r.fac_rnk_cd) OVER (PARTITION BY scope, cyear) > 0 THEN by_code ELSE by_title END AS fac_rnk
    FROM scoped_records r
    JOIN job_ranks k ON k.job_ttl IS NOT DISTINCT FROM r.job_ttl AND k.fac_rnk_cd IS NOT DISTINCT FROM r.fac_rnk_cd
), first_slots AS (
    SELECT cyear, pers_nbr, derived_rnk_bc FROM additional_ranks WHERE derived_rnk_bc > 0
    QUALIFY rank() OVER (PARTITION BY cyear, pers_nbr ORDER BY seq) = 1
)
SELECT *,
       CASE WHEN cyear = 2011 AND job_cd IN ('20001600', '20001601') THEN 4
            ELSE coalesce(fac_rnk, derived_rnk_bc) END AS derived_rank_rev,
       CASE WHEN derived_rank_rev IS NULL AND status_cd IN ('TENR', 'TPRO') THEN 'Professor'
            ELSE ['Instructor', 'Asst Professor', 'Assoc Professor', 'Professor'][derived_rank_rev] END AS rank_name
FROM by_job LEFT JOIN first_slots USING (cyear, pers_nbr)
