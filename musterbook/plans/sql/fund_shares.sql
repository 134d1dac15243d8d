-- Each appointment's funding per paying org and fund.
WITH sums AS (
    SELECT cyear, pers_nbr, org_cd AS org_cd_pay, fund_grp_cd, fund,
           sum(coalesce(wt_pct, 0))::DECIMAL(15, 2) AS wt_pct,
           sum(coalesce(pymt_wage_typ_amt, 0))::DECIMAL(22, 2) AS pymt_wage_typ_amt
    FROM census_costs JOIN census_funds USING (cyear, fund) JOIN census_salaries USING (cyear, pers_nbr)
    WHERE org_cd IS NOT NULL AND fund_grp_cd IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(pymt_wage_typ_amt) OVER (PARTITION BY cyear, pers_nbr))::DECIMAL(22, 2) AS sum_pymt_wage_typ_amt,
       100 * pymt_wage_typ_amt::DOUBLE / nullif(sum_pymt_wage_typ_amt, 0) AS weight_percent,
       CASE WHEN fund[:4] = 'MSDC' THEN '5'
            ELSE coalesce((MAP {'MSG': '1', 'MSR': '2', 'MSD': '3', 'MSX': '4', 'MSA': '9'})[fund[:3]], '5') END AS fund_typ
FROM sums
