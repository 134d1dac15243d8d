-- The rank that each job title and rank code stand for.
SELECT DISTINCT job_ttl, fac_rnk_cd,
       nullif(regexp_extract(fac_rnk_cd, '(?s)^...([0-9])', 1), '')::INT AS by_code,
       CASE WHEN job_ttl ILIKE '%professorial%' OR job_ttl ILIKE '%assistant instructor%' THEN NULL
            WHEN job_ttl ILIKE '%instructor%' THEN 1
            WHEN job_ttl ILIKE '%assistant professor%' THEN 2
            WHEN job_ttl ILIKE '%associate professor%' THEN 3
            WHEN regexp_matches(job_ttl, 'prof(essor|,|-|$)', 'i') THEN 4 END AS by_title
FROM job_catalog
