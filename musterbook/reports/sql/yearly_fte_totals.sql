SELECT cyear, coalesce(sum(COLUMNS('fte$')), 0)::DECIMAL(24, 9)
FROM (SELECT * FROM academic_fte_by_fund_unit UNION ALL BY NAME SELECT * FROM nonacademic_fte_by_fund_unit)
GROUP BY cyear
