SELECT cyear, outcome, count(*) AS row_count, sum(coalesce(pymt_wage_typ_amt, 0))::DECIMAL(22, 2) AS amount
FROM (
    SELECT *,
           CASE WHEN end_date < start_date THEN 'inverted_dates'
                WHEN fund IS NULL THEN 'missing_fund'
                WHEN NOT EXISTS (SELECT 1 FROM fund_master f WHERE f.cyear = c.cyear AND f.fund = c.fund) THEN 'unknown_fund'
                WHEN NOT EXISTS (SELECT 1 FROM crosswalk x WHERE x.cyear = c.cyear AND x.pers_nbr = c.pers_nbr)
                    THEN 'unknown_pers_nbr'
                WHEN wt_pct BETWEEN 0 AND 100 THEN 'accepted'
                ELSE 'bad_percent' END AS outcome
    FROM cost_distribution c
)
GROUP BY ALL
