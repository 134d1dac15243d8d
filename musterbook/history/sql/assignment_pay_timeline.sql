SELECT DISTINCT cyear, pers_nbr, greatest(start_date, base_pay_start_date) AS valid_from,
       least(end_date, base_pay_end_date) AS valid_to, job_cd, org_cd, capc_util_lvl, anl_sal
FROM primary_assignment JOIN base_pay USING (cyear, pers_nbr)
WHERE src_stype = '0' AND valid_from <= valid_to
