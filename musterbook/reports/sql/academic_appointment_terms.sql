SELECT cyear, pers_id, pers_nbr, fullpart, empperc, posmo, apptbas, sal_fte, tbdate, tedate FROM academic_records
