SELECT cuc || '00' AS ncuc, cuc, concat(cyear - 2000, cyear - 1999) AS fyear, NULL::VARCHAR AS sem, cyear,
       NULL::VARCHAR AS ayear, if(emp_cat_cd = 'SZ', 'E', right(emp_cat_cd, 1)) AS employee_group,
       '0' AS occupation_code, fte_total, fte_gf, fte_erf, fte_des, fte_aux, fte_oth, zpid, pers_id, ssn AS eid, name,
       job_ttl AS title, pay_scale_lvl_cd AS level_code, if(cul >= 90, '1', '2') AS fullpart,
       fullpart || '2' AS time_code, eeo_1 AS eeo_code, ethnic AS ethnic_code,
       ethnic1 AS ethnic_code1, ethnic2 AS ethnic_code2, ethnic3 AS ethnic_code3, ethnic4 AS ethnic_code4,
       ethnic5 AS ethnic_code5, gender AS gndr_flag, citizen AS ctzn_flag, (cul * 0.01)::DECIMAL(24, 9) AS person_fte,
       fund AS account, fund_typ AS fund, NULL::VARCHAR AS category, NULL::VARCHAR AS type,
       NULL::VARCHAR AS type_source, 4 AS function
FROM staff_funding
