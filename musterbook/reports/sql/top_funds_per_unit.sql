SELECT cyear, org_cd_pay, (row_number() OVER (PARTITION BY cyear, org_cd_pay ORDER BY amount DESC, fund))::INT AS place,
       fund, amount, positions, amount::DOUBLE / nullif(sum(amount) OVER (PARTITION BY cyear, org_cd_pay), 0) AS share
FROM (
    SELECT cyear, org_cd_pay, fund, sum(pymt_wage_typ_amt)::DECIMAL(22, 2) AS amount, count(DISTINCT pers_nbr) AS positions
    FROM fund_shares GROUP BY ALL
)
QUALIFY place <= 5
