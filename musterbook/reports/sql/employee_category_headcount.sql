SELECT cyear, mau_code, dept_code, employee_category, count(DISTINCT pers_nbr) AS positions,
       count(DISTINCT pers_id) AS people, count(DISTINCT pers_id) FILTER (ipeds_flag = 'Y') AS reported_people,
       (sum(coalesce(capc_util_lvl, 0)) * 0.01)::DECIMAL(24, 9) AS fte
FROM person_position_job GROUP BY ALL
