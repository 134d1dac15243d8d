SELECT cyear, employee_category,
       count(*) FILTER (new_hires + new_hires_act = 2) AS by_both,
       count(*) FILTER (new_hires > new_hires_act) AS by_service_only,
       count(*) FILTER (new_hires < new_hires_act) AS by_action_only,
       count(*) FILTER (new_hires + new_hires_act = 0) AS by_neither
FROM person_position_job GROUP BY ALL
