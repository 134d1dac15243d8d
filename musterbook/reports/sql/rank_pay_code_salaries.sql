SELECT cyear, rankpc, count(*) AS positions, avg(sal_fte) AS mean_sal_fte FROM academic_records GROUP BY ALL
