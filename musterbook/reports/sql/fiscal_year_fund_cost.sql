-- Whole cents keep the division exact; halves go away from zero.
WITH charges AS (
    SELECT *, least(end_date, last_day(month_start)) - greatest(start_date, month_start) + 1 AS days
    FROM (
        SELECT *, (make_date(cyear - 1, 7, 1) + to_months(unnest(range(12))::INT))::DATE AS month_start
        FROM cost_distribution WHERE lbr_dstr_tbl_typ = 'DIST' AND pymt_wage_typ_amt IS NOT NULL
    )
), sums AS (
    SELECT cyear, fund, month_start, day(last_day(month_start)) AS length,
           sum((pymt_wage_typ_amt * 100)::HUGEINT * days) AS cent_days, count(DISTINCT pers_nbr) AS positions
    FROM charges WHERE days > 0 GROUP BY ALL
)
SELECT cyear, fund, month_start,
       ((sign(cent_days) * ((2 * abs(cent_days) + length) // (2 * length)))::DECIMAL(30, 0) * 0.01)::DECIMAL(22, 2) AS cost,
       positions
FROM sums
