-- Paid academic positions with their terms, class, pay code and outlook flags.
SELECT *,
       CASE WHEN cul >= 100 THEN '1' ELSE '2' END AS fullpart,
       cul AS empperc,
       least(12, (end_date - start_date) * 12 // 365)::VARCHAR AS posmo,
       CASE WHEN emp_sgrp_cd IN ('AN', 'AO', 'AQ') THEN 'AN' WHEN emp_sgrp_cd IN ('AP', 'AR') THEN 'AY' END AS apptbas,
       anl_sal::DOUBLE / nullif(cul, 0) * 100 AS sal_fte,
       coalesce(status_cd, 'E') LIKE '%E' AS on_term,
       CASE WHEN on_term THEN start_date END AS tbdate,
       CASE WHEN on_term THEN prim_asgn_end_date END AS tedate,
       CASE WHEN status_cd IN ('TENR', 'TPRO') THEN 'FW' WHEN on_term AND derived_rank_rev IS NOT NULL THEN 'FT'
            WHEN status_cd IN ('CLIB', 'CPLB') THEN 'LW' WHEN emp_cat_cd = 'FLF' THEN 'LT'
            WHEN status_cd IN ('CEXT', 'CPEX') THEN 'MW' WHEN emp_cat_cd = 'FEF' THEN 'MT'
            WHEN status_cd IN ('CNSC', 'CPNS') THEN 'NW' WHEN emp_cat_cd = 'FNF' THEN 'NT'
            WHEN status_cd IN ('CPSP', 'CSPC') THEN 'SW' WHEN emp_cat_cd = 'FSF' THEN 'ST'
            WHEN status_cd = 'COTR' THEN 'UW' ELSE 'UT' END AS statc,
       CASE WHEN job_ttl LIKE '%Post%' THEN 'XPF0'
            WHEN rank_name IS NOT NULL THEN (MAP {'Professor': 'AA00', 'Assoc Professor': 'BB00',
                                                  'Asst Professor': 'CC00', 'Instructor': 'DD00'})[rank_name]
            WHEN emp_cat_cd[:2] IN ('FX', 'FM') AND derived_rank_rev IS NULL THEN '0000'
            WHEN job_ttl LIKE '%- Advisor%' THEN 'SSA0' WHEN job_ttl LIKE '%- Curric%' THEN 'SSC0'
            WHEN job_ttl LIKE '%- Outreach%' THEN 'SSP0' WHEN job_ttl LIKE '%- Research%' THEN 'SSR0'
            WHEN job_ttl LIKE '%- Teacher%' THEN 'SST0'
            WHEN statc LIKE 'M_' THEN 'MU00' WHEN emp_cat_cd IN ('FLF', 'FLC') THEN 'LLD0' WHEN statc LIKE 'N_' THEN 'NEC0'
            WHEN regexp_matches(job_ttl, 'Coach|Athlet') THEN 'VJ00' WHEN job_ttl LIKE '%Lectur%' THEN 'TL00'
            WHEN job_ttl LIKE '%Intern-%' THEN 'Ul00' WHEN job_ttl LIKE '%Resident-%' THEN 'UR00'
            WHEN job_ttl LIKE '%Scholar-%' THEN 'UVSV' WHEN job_ttl LIKE '%Assistant Instructor%' THEN 'TA00'
            WHEN job_ttl LIKE '%Research Associate%' THEN 'URA0' ELSE 'YZ00' END AS rankpc,
       coalesce(vstd_date <= make_date(cyear + 1, 7, 1), false)::INT AS retire_elig,
       coalesce(nullif(prim_asgn_end_date, DATE '1900-01-01') <= make_date(cyear + 1, 7, 1), false)::INT AS fixterm_exp,
       CASE WHEN age IS NULL THEN 0 ELSE least(8, greatest(1, floor(age / 5) - 5)) END AS band,
       (band = 1)::INT AS ar1, (band = 2)::INT AS ar2, (band = 3)::INT AS ar3, (band = 4)::INT AS ar4,
       (band = 5)::INT AS ar5, (band = 6)::INT AS ar6, (band = 7)::INT AS ar7, (band = 8)::INT AS ar8
FROM classified_records
WHERE scope = 'census' AND emp_cat_cd_1 = 'F' AND anl_sal > 0 AND ltd = 'N'
  AND coalesce(emp_sgrp_cd, '') NOT IN ('AT', 'AS', 'B4', 'AC', 'A1', 'AW', 'AD', 'AX', 'B7', 'B8')
