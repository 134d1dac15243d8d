SELECT cyear, rpname, gender, count(*) AS positions,
       quantile_cont(sal_fte, 0.25) AS p25, quantile_cont(sal_fte, 0.5) AS p50, quantile_cont(sal_fte, 0.75) AS p75,
       p50 / nullif(any_value(rank_median), 0) AS median_ratio
FROM (
    SELECT *, quantile_cont(sal_fte, 0.5) OVER (PARTITION BY cyear, rpname) AS rank_median
    FROM academic_detail WHERE ranked_faculty = 1 AND rpname IS NOT NULL AND sal_fte IS NOT NULL
)
GROUP BY cyear, rpname, gender
