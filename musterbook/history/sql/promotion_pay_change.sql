WITH salaries AS (SELECT * FROM base_pay WHERE src_stype = '0' AND anl_sal IS NOT NULL),
promotions AS (
    SELECT DISTINCT cyear, pers_nbr, start_date AS action_date FROM personnel_action
    WHERE actn_typ_cd = 'ZP' AND start_date BETWEEN make_date(cyear - 1, 10, 2) AND make_date(cyear, 10, 1)
)
SELECT *, (salary_after - salary_before)::DECIMAL(13, 2) AS raise_amount
FROM (
    SELECT *,
           (SELECT anl_sal FROM salaries s
            WHERE s.cyear = p.cyear AND s.pers_nbr = p.pers_nbr AND base_pay_start_date < action_date
            ORDER BY base_pay_start_date DESC, anl_sal DESC LIMIT 1) AS salary_before,
           (SELECT anl_sal FROM salaries s
            WHERE s.cyear = p.cyear AND s.pers_nbr = p.pers_nbr AND base_pay_start_date >= action_date
            ORDER BY base_pay_start_date, anl_sal DESC LIMIT 1) AS salary_after
    FROM promotions p
)
