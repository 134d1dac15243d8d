-- Whole cents keep the division exact; halves go away from zero.
WITH months AS (
    SELECT cyear, make_date(cyear, unnest(range(1, 10)), 1) AS month_start
    FROM (SELECT cyear FROM cost_distribution INTERSECT SELECT cyear - 1 FROM cost_distribution)
), sums AS (
    SELECT m.cyear, pers_nbr, fund, month_start, c.cyear > m.cyear AS restates, day(last_day(month_start)) AS length,
           sum((pymt_wage_typ_amt * 100)::HUGEINT
               * greatest(least(end_date, last_day(month_start)) - greatest(start_date, month_start) + 1, 0)) AS cent_days
    FROM months m JOIN cost_distribution c ON c.cyear BETWEEN m.cyear AND m.cyear + 1
    WHERE lbr_dstr_tbl_typ = 'DIST' AND pymt_wage_typ_amt IS NOT NULL
    GROUP BY ALL
), sides AS (
    SELECT cyear, pers_nbr, fund, month_start,
           coalesce(sum(charge) FILTER (NOT restates), 0)::DECIMAL(22, 2) AS booked,
           coalesce(sum(charge) FILTER (restates), 0)::DECIMAL(22, 2) AS restated
    FROM (SELECT *, (sign(cent_days) * ((2 * abs(cent_days) + length) // (2 * length)))::DECIMAL(30, 0) * 0.01 AS charge FROM sums)
    GROUP BY ALL
)
SELECT *, CASE WHEN sum(adjustment) OVER entries = 0 THEN 'transfer'
               WHEN bool_and(adjustment > 0) OVER entries THEN 'charge'
               WHEN bool_and(adjustment < 0) OVER entries THEN 'credit'
               ELSE 'mixed' END AS kind
FROM (SELECT *, (restated - booked)::DECIMAL(22, 2) AS adjustment FROM sides WHERE booked <> restated)
WINDOW entries AS (PARTITION BY cyear, pers_nbr, month_start)
