-- A spell starts on a covered day that follows an uncovered one; each action joins the latest such start.
WITH leaves AS (SELECT * FROM personnel_action WHERE emp_status_cd = '1' AND start_date <= end_date),
starts AS (
    SELECT DISTINCT cyear, pers_nbr, start_date AS spell_start FROM leaves l
    WHERE NOT EXISTS (SELECT 1 FROM leaves e WHERE e.cyear = l.cyear AND e.pers_nbr = l.pers_nbr
                      AND l.start_date - 1 BETWEEN e.start_date AND e.end_date)
)
SELECT l.cyear, l.pers_nbr, spell_start, nullif(max(end_date), DATE '9999-12-31') AS spell_end,
       (spell_end - spell_start + 1)::INT AS day_count, count(DISTINCT start_date) AS action_starts,
       count(*) FILTER (cust_status_cd IN ('6', '8')) > 0 AS disability
FROM leaves l ASOF JOIN starts s ON s.cyear = l.cyear AND s.pers_nbr = l.pers_nbr AND s.spell_start <= l.start_date
GROUP BY l.cyear, l.pers_nbr, spell_start
