WITH coded AS (
    SELECT cyear, count(*) OVER (PARTITION BY cyear) AS year_rows, employee_category, rank_name, emp_status_cd, ltd,
           temp_on_call, deterfac, ipeds_flag, gender, ethnic, citizen, degree
    FROM person_position_job
)
SELECT cyear, column_name, code, count(*) AS positions, count(*) / year_rows AS share
FROM coded UNPIVOT INCLUDE NULLS (code FOR column_name IN (* EXCLUDE (cyear, year_rows)))
GROUP BY cyear, year_rows, column_name, code
