WITH ranges AS (SELECT DISTINCT cyear, pers_nbr, start_date, end_date FROM primary_assignment),
reached AS (
    SELECT *, max(end_date) OVER (PARTITION BY cyear, pers_nbr ORDER BY start_date, end_date
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM ranges WHERE start_date <= end_date
)
SELECT *, 'inverted' AS finding, NULL::INT AS day_count FROM ranges WHERE end_date < start_date
UNION ALL
SELECT * EXCLUDE (reach), 'overlap', (least(end_date, reach) - start_date + 1)::INT FROM reached WHERE start_date <= reach
UNION ALL
SELECT * EXCLUDE (reach), 'gap', (start_date - reach - 1)::INT FROM reached WHERE start_date - reach > 1
