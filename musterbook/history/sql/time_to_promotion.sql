WITH ranks AS (
    SELECT pers_id, cyear, max(derived_rank_rev) AS rank FROM person_position_job
    WHERE employee_category = 'Tenure Sys' AND pers_id IS NOT NULL AND derived_rank_rev IS NOT NULL GROUP BY ALL
)
SELECT pers_id, from_rank, first_year, min(cyear) FILTER (cyear > first_year AND rank > from_rank) AS promoted_year,
       coalesce(promoted_year, max(cyear)) - first_year AS years_observed
FROM (SELECT pers_id, rank AS from_rank, min(cyear) AS first_year FROM ranks WHERE rank IN (2, 3) GROUP BY ALL)
JOIN ranks USING (pers_id)
GROUP BY pers_id, from_rank, first_year
