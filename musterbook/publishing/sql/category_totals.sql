-- What a restated census compares. It is taken once over each year's own extract, and once over the following one.
SELECT cyear, employee_category, count(*) AS positions, count(*) FILTER (ipeds_flag = 'Y') AS reported,
       CAST(coalesce(sum(capc_util_lvl), 0) * 0.01 AS DECIMAL(24, 9)) AS fte
FROM person_position_job
GROUP BY ALL
