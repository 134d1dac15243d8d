SELECT * EXCLUDE (egrp, af, gf), af AS fyaffte, gf AS fygffte, (af - gf)::DECIMAL(24, 9) AS fyngfte
FROM fund_unit_totals WHERE employee_category = 'Non Acad'
