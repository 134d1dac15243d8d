SELECT cyear, CASE grouping(mau_code_pay, dept_code_pay) WHEN 0 THEN 'dept' WHEN 1 THEN 'mau' ELSE 'all' END AS unit_level,
       mau_code_pay, dept_code_pay, count(DISTINCT pers_id) AS people,
       coalesce(sum(fte_funding_derived), 0)::DECIMAL(24, 9) AS fte,
       coalesce(sum(gffte), 0)::DECIMAL(24, 9) AS general_fund_fte,
       sum(pymt_wage_typ_amt)::DECIMAL(22, 2) AS amount
FROM cost_fund_distribution GROUP BY cyear, ROLLUP (mau_code_pay, dept_code_pay)
