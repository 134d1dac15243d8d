-- Slots in force with the rank they state and the rank they confer.
SELECT *,
       CASE WHEN count(fas_rnk_cd) OVER (PARTITION BY cyear) > 0
                THEN nullif(regexp_extract(fas_rnk_cd, '(?s)^...([0-9])', 1), '')::INT
            WHEN fas_asgn_nm LIKE '%PROFESSORIAL%' OR fas_asgn_nm LIKE '%ASSISTANT INSTRUCTOR%' THEN NULL
            WHEN fas_asgn_nm LIKE '%INSTRUCTOR%' THEN 1
            WHEN fas_asgn_nm LIKE '%ASSISTANT PROFESSOR%' THEN 2
            WHEN fas_asgn_nm LIKE '%ASSOCIATE PROFESSOR%' THEN 3
            WHEN fas_asgn_nm LIKE '%PROFESSOR%' OR fas_asgn_nm LIKE 'PROF%' THEN 4 END AS derived_rnk,
       CASE WHEN asgn_typ_cd IN ('2', '3', '4', '8', '9', 'A', 'B') THEN NULL
            ELSE coalesce(derived_rnk, CASE WHEN fas_asgn_nm LIKE '%LECTURER%' THEN 0 END) END AS derived_rnk_bc
FROM assignment_slots_long
WHERE make_date(cyear, 10, 1) BETWEEN start_date AND end_date
