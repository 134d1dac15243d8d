SELECT * EXCLUDE (scope), if(emp_status_cd IS NULL, NULL, 'Y') AS active, if(anl_sal > 0, 'Y', 'N') AS salaryflag
FROM classified_records WHERE scope = 'everyone'
