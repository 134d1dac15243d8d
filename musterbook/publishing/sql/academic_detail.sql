SELECT zpid, pers_id, mau_code || dept_code || '00' AS ncuc, mau_code || dept_code AS cuc,
       concat(cyear - 2000, cyear - 1999) AS fyear, NULL::VARCHAR AS sem, cyear, NULL::VARCHAR AS ayear,
       ssn AS eid, name, '4' AS type, statc, fullpart, empperc, posmo, eeo_1 AS eeo, ethnic, gender,
       NULL::VARCHAR AS handicap, citizen, degree, apptbas, anl_sal AS salary, sal_fte, acum_fte_svc_mths AS servmos,
       rankpc, rank_name AS rpname, birth_date AS bdate, cont_svc_date AS cdate,
       CASE WHEN vstd_date < DATE '2900-01-01' THEN vstd_date END AS vdate, tbdate, tedate,
       tenure_cont_sys_entr_date AS cedate, age, new_hires, retire_elig, fixterm_exp,
       COLUMNS('^ar[1-8]$'), COLUMNS('^ethnic[1-5]$'), 1 AS total,
       (employee_category = 'Tenure Sys')::INT AS tenure_system,
       (employee_category = 'Fix Fac')::INT AS fixed_term_faculty,
       (employee_category = 'Cont Staff')::INT AS continuing_staff,
       (employee_category = 'Fix Staff')::INT AS fixed_term_staff,
       tenure_system + fixed_term_faculty AS ranked_faculty,
       continuing_staff + fixed_term_staff AS unranked_faculty
FROM academic_records
