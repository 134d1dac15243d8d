WITH heads AS (
    SELECT true AS is_current, cyear, employee_category, pers_id, ipeds_flag = 'Y' AS reported FROM person_position_job
    UNION ALL
    SELECT false, cyear, employee_category, pers_id, reported FROM legacy_positions
), figures AS (
    SELECT is_current, cyear, employee_category, unnest(['positions', 'reported_people']) AS measure,
           unnest([count(*), count(DISTINCT pers_id) FILTER (reported)]) AS value
    FROM heads GROUP BY is_current, cyear, employee_category
    UNION ALL
    SELECT true, cyear, employee_category, unnest(['funded_fte', 'general_fund_fte']), unnest([fte_funding_derived, gffte])
    FROM cost_fund_distribution
    UNION ALL
    SELECT false, cyear, employee_category, unnest(['funded_fte', 'general_fund_fte']), unnest([fte, gffte])
    FROM legacy_funding
)
SELECT cyear, employee_category, measure,
       coalesce(sum(value) FILTER (is_current), 0)::DECIMAL(24, 9) AS current_value,
       coalesce(sum(value) FILTER (NOT is_current), 0)::DECIMAL(24, 9) AS legacy_value,
       (current_value - legacy_value)::DECIMAL(24, 9) AS difference
FROM figures GROUP BY cyear, employee_category, measure
