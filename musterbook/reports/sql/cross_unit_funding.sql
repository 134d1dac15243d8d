WITH flows AS (
    SELECT cyear, mau_code_pay AS payer_mau, mau_code AS owner_mau, count(DISTINCT pers_nbr) AS positions,
           coalesce(sum(fte_funding_derived), 0)::DECIMAL(24, 9) AS fte, sum(pymt_wage_typ_amt)::DECIMAL(22, 2) AS amount
    FROM cost_fund_distribution WHERE mau_code_pay <> mau_code GROUP BY ALL
)
SELECT f.*, (f.fte - coalesce(back.fte, 0))::DECIMAL(24, 9) AS net_fte
FROM flows f LEFT JOIN flows back ON back.cyear = f.cyear AND back.payer_mau = f.owner_mau AND back.owner_mau = f.payer_mau
