SELECT cyear, pers_id, pers_nbr, emp_cat_cd_1, fac_staff, pos_num, deterfac, fac_staf_pos_flag, ipeds_flag
FROM flagged_records
