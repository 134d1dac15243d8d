WITH month_ends AS (
    SELECT *, last_day(make_date(cyear - 1, 10, 1) + to_months(unnest(range(12))::INT)) AS month_end
    FROM primary_assignment
), states AS (
    SELECT cyear, month_end, org_cd, pers_nbr, max(emp_status_cd) AS status
    FROM month_ends m JOIN personnel_action a USING (cyear, pers_nbr)
    WHERE month_end BETWEEN m.start_date AND m.end_date AND month_end BETWEEN a.start_date AND a.end_date
      AND emp_status_cd IN ('1', '3')
    GROUP BY ALL
)
SELECT cyear, month_end, org_cd, count(*) FILTER (status = '3') AS active, count(*) FILTER (status = '1') AS on_leave
FROM states GROUP BY ALL
