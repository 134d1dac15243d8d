WITH causes AS (
    SELECT cyear, employee_category, coalesce(capc_util_lvl, 0) * 0.01 AS fte,
           CASE WHEN temp_on_call = 'Y' THEN 1 WHEN ltd = 'Y' THEN 2 WHEN coalesce(anl_sal, 0) <= 0 THEN 3
                WHEN NOT EXISTS (SELECT 1 FROM fund_shares s WHERE s.cyear = p.cyear AND s.pers_nbr = p.pers_nbr) THEN 4
                ELSE 5 END AS cause
    FROM person_position_job p
), appointments AS (
    SELECT cyear, employee_category, sum(fte) AS appointed,
           sum(fte) FILTER (cause = 1) AS temp_or_on_call, sum(fte) FILTER (cause = 2) AS on_disability,
           sum(fte) FILTER (cause = 3) AS unsalaried, sum(fte) FILTER (cause = 4) AS unfunded,
           sum(fte) FILTER (cause = 5) AS funded
    FROM causes GROUP BY ALL
), lines AS (
    SELECT cyear, employee_category, sum(fte_funding_derived) AS distributed,
           sum(fte_funding_derived) FILTER (pers_id IS NULL) AS no_person,
           sum(fte_funding_derived) FILTER (pers_id IS NOT NULL AND mau_code_pay || dept_code_pay IS NULL) AS no_unit
    FROM cost_fund_distribution GROUP BY ALL
), totals AS (
    SELECT cyear, employee_category, sum(gaaffte + tsaffte + oraffte + csaffte + ftsaffte) AS published
    FROM academic_fte_by_fund_unit GROUP BY ALL
    UNION ALL
    SELECT cyear, employee_category, sum(fyaffte) FROM nonacademic_fte_by_fund_unit GROUP BY ALL
)
SELECT cyear, employee_category, coalesce(COLUMNS(* EXCLUDE (cyear, employee_category)), 0)::DECIMAL(24, 9)
FROM (
    SELECT *, coalesce(distributed, 0) - coalesce(funded, 0) AS weighting_gap
    FROM appointments LEFT JOIN lines USING (cyear, employee_category) LEFT JOIN totals USING (cyear, employee_category)
)
