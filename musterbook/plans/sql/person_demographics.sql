SELECT cyear, pers_id, age, citizen, gender, ethnic, ethnic1, ethnic2, ethnic3, ethnic4, ethnic5, name, lst_fst_mid_name
FROM recoded_people
