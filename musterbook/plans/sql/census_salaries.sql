-- Base salaries in force on the census date.
SELECT * FROM base_pay
WHERE src_stype = '0' AND make_date(cyear, 10, 1) BETWEEN base_pay_start_date AND base_pay_end_date
