WITH present AS (
    SELECT cyear, pers_id, min(employee_category) AS category FROM person_position_job WHERE ipeds_flag = 'Y' GROUP BY ALL
)
SELECT cyear, coalesce(before.category, 'Absent') AS from_category, coalesce(present.category, 'Absent') AS to_category,
       count(*) AS people
FROM present FULL JOIN (SELECT cyear + 1 AS cyear, pers_id, category FROM present) before USING (cyear, pers_id)
WHERE cyear IN (SELECT cyear FROM present) AND cyear - 1 IN (SELECT cyear FROM present)
GROUP BY ALL
