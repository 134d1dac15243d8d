SELECT cyear, coalesce(sum(COLUMNS('^fte_')), 0)::DECIMAL(24, 9) FROM nonacademic_fte_detail GROUP BY cyear
