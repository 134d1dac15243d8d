WITH present AS (
    SELECT cyear, pers_id, min(emp_cat_cd_1) AS class FROM census_population WHERE pers_id IS NOT NULL GROUP BY ALL
), followed AS (
    SELECT pers_id, min(cyear) AS cohort_year, arg_min(class, cyear) AS entry_class,
           unnest(generate_series(min(cyear), (SELECT max(cyear) FROM present)))::INT AS cyear
    FROM present GROUP BY pers_id
), seen AS (
    SELECT *, bool_and(class IS NOT NULL) OVER (PARTITION BY pers_id ORDER BY cyear) AS always
    FROM followed LEFT JOIN present USING (cyear, pers_id)
)
SELECT cohort_year, entry_class, cyear, count(*) AS cohort_size, count(class) AS present,
       count(*) FILTER (always) AS unbroken, count(class) / count(*) AS retention
FROM seen GROUP BY ALL
