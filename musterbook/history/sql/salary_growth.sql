WITH salaries AS (
    SELECT cyear, pers_nbr, anl_sal::DOUBLE / capc_util_lvl * 100 AS fte_salary
    FROM census_salaries WHERE anl_sal > 0 AND capc_util_lvl > 0
    QUALIFY row_number() OVER (PARTITION BY cyear, pers_nbr
                               ORDER BY base_pay_start_date DESC, anl_sal DESC, capc_util_lvl DESC) = 1
)
SELECT s.*, p.cyear AS previous_cyear, pow(s.fte_salary / p.fte_salary, 1 / (s.cyear - p.cyear)) AS yearly_factor,
       s.fte_salary / arg_min(s.fte_salary, s.cyear) OVER (PARTITION BY s.pers_nbr) AS factor_since_first
FROM salaries s ASOF LEFT JOIN salaries p ON p.pers_nbr = s.pers_nbr AND p.cyear < s.cyear
