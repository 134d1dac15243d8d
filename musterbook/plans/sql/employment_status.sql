-- Census status, summer hire and long-term disability of each appointment.
WITH dates AS (
    SELECT cyear, pers_nbr,
           count(*) FILTER (actn_typ_cd = 'ZA' AND emp_status_cd IN ('1', '3')
                            AND year(start_date) = cyear AND quarter(start_date) = 3) AS hires,
           max(start_date) FILTER (actn_typ_cd = 'ZQ' AND emp_status_cd = '1' AND cust_status_cd IN ('6', '8')) AS disabled,
           max(start_date) FILTER (emp_status_cd = '3') AS max_active_date
    FROM personnel_action GROUP BY cyear, pers_nbr
)
SELECT cyear, pers_nbr, emp_status_cd, (hires > 0)::INT AS new_hires_act,
       CASE WHEN disabled <= make_date(cyear, 10, 1) THEN disabled END AS max_actn_dt,
       max_active_date,
       CASE WHEN max_actn_dt >= coalesce(max_active_date, max_actn_dt) THEN 'Y' ELSE 'N' END AS ltd
FROM dates
LEFT JOIN (SELECT DISTINCT cyear, pers_nbr, emp_status_cd FROM census_actions WHERE emp_status_cd IN ('1', '3'))
    USING (cyear, pers_nbr)
