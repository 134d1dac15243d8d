SELECT *, (row_number() OVER (stratum ORDER BY sha256(cyear || ':' || pers_nbr), pers_nbr))::INT AS place,
       count(*) OVER stratum AS stratum_size, stratum_size / least(stratum_size, 25) AS sample_weight
FROM (SELECT DISTINCT cyear, employee_category, pers_nbr FROM person_position_job)
WINDOW stratum AS (PARTITION BY cyear, employee_category)
QUALIFY place <= 25
