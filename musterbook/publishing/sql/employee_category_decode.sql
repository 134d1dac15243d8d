SELECT DISTINCT cyear, emp_cat_cd, left(emp_cat_cd, 1) AS emp_cat_code_1, left(emp_cat_cd, 2) AS emp_cat_code_12,
       substr(emp_cat_cd, 3, 1) AS emp_cat_code_3,
       (MAP {'D': 'Student', 'F': 'Faculty and Academic Staff', 'G': 'Graduate Assistant', 'S': 'Support Staff',
             'T': 'Temporary On Call'})[emp_cat_code_1] AS emp_cat_code_name_1,
       (MAP {'D': 'Student', 'FE': 'Extension Academic', 'FF': 'Faculty', 'FH': 'Research', 'FL': 'Librarian',
             'FM': 'Academic', 'FN': 'NSCL', 'FR': 'Other', 'FS': 'Specialist', 'FT': 'Other Title',
             'FX': 'Executive Management', 'G': 'Grad Asst', 'S1': 'Service-Maintenance', 'S2': 'Stage Managers',
             'S5': 'Operating Engineers', 'S9': 'Skilled Trades', 'SC': 'Clerical/Technical', 'SE': 'Extension Support',
             'SF': 'Police', 'SK': 'Sergeants', 'SN': 'Nurses', 'SP': 'Professional', 'SR': 'Residence Life',
             'SS': 'Supervisory', 'SX': 'Confidential', 'SZ': 'Off Campus Supervisory',
             'T0': 'Support Staff Temp/On Call', 'TF': 'Academic On Call', 'TM': 'Support Staff Monthly On Call',
             'TS': 'Support Staff On Call', 'TV': 'Support Staff Variable On Call'})[emp_cat_code_12] AS emp_cat_code_name_12,
       (MAP {'C': 'Continuing System', 'E': 'Executive Management', 'F': 'Fixed Term', 'M': 'Management',
             'T': 'Tenure System', '9': 'Additional'})[emp_cat_code_3] AS emp_cat_code_name_3
FROM job_catalog WHERE emp_cat_cd IS NOT NULL
