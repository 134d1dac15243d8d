SELECT cyear, pers_nbr,
       CASE WHEN lines IS NULL THEN 'unfunded' WHEN salaried IS NULL THEN 'unsalaried'
            WHEN percent > 100 THEN 'over' WHEN percent < 100 THEN 'under' END AS finding,
       coalesce(lines, 0) AS line_count, coalesce(percent, 0)::DECIMAL(15, 2) AS total_pct
FROM (SELECT cyear, pers_nbr, count(*) AS lines, sum(coalesce(wt_pct, 0)) AS percent FROM census_costs GROUP BY ALL)
FULL JOIN (SELECT DISTINCT cyear, pers_nbr, true AS salaried FROM census_salaries WHERE anl_sal > 0) USING (cyear, pers_nbr)
WHERE finding IS NOT NULL
