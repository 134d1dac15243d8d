-- One row per filled slot of an additional assignment.
SELECT * FROM (
    SELECT cyear, pers_nbr, start_date, end_date, unnest([2, 3, 4, 5]) AS seq,
           unnest([fas_rnk_cd_2, fas_rnk_cd_3, fas_rnk_cd_4, fas_rnk_cd_5]) AS fas_rnk_cd,
           unnest([fas_asgn_nm_2, fas_asgn_nm_3, fas_asgn_nm_4, fas_asgn_nm_5]) AS fas_asgn_nm,
           unnest([asgn_typ_cd_2, asgn_typ_cd_3, asgn_typ_cd_4, asgn_typ_cd_5]) AS asgn_typ_cd
    FROM fas_assignment
)
WHERE coalesce(fas_rnk_cd, fas_asgn_nm, asgn_typ_cd) IS NOT NULL
