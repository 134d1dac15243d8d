-- Personal details in force, with their published codes and names.
WITH prepared AS (
    SELECT *,
           [(MAP {'R1': '4', 'R2': '7', 'R3': '1', 'R4': '6', 'R5': '5'})[code]
            FOR code IN [racial_cat_cd_1, racial_cat_cd_2, racial_cat_cd_3, racial_cat_cd_4, racial_cat_cd_5]] AS races,
           CASE WHEN ethnc_cd = 'E1' THEN 0 ELSE 1 END AS shift,
           [regexp_replace(part, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') FOR part IN [lst_nm, fst_nm, mid_nm]] AS trimmed
    FROM census_people
)
SELECT * EXCLUDE (races, shift, trimmed, start_date, end_date),
       (make_date(cyear, 7, 1) - birth_date) / 365.25::DOUBLE AS age,
       CASE WHEN res_status_cd = 'N' THEN '3' WHEN res_status_cd IN ('S', 'T', 'A') THEN '2' ELSE '1' END AS citizen,
       CASE WHEN gndr_cd = '2' THEN 'F' ELSE 'M' END AS gender,
       CASE WHEN shift = 0 THEN '3' ELSE races[1] END AS ethnic,
       races[1 + shift] AS ethnic1, races[2 + shift] AS ethnic2, races[3 + shift] AS ethnic3,
       races[4 + shift] AS ethnic4, races[5 + shift] AS ethnic5,
       CASE WHEN fst_nm IS NULL THEN trimmed[1] ELSE trimmed[1] || ', ' || fst_nm END AS name,
       CASE WHEN mid_nm IS NULL THEN name ELSE trimmed[1] || ', ' || trimmed[2] || ' ' || trimmed[3] END AS lst_fst_mid_name
FROM prepared
