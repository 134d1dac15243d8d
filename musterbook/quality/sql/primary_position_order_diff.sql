SELECT cyear, pers_id, present.pers_nbr, present.deterfac, earlier.pers_nbr AS pers_nbr_old, earlier.deterfac AS deterfac_old
FROM (SELECT * FROM position_choices WHERE ordering = 'present') present
FULL JOIN (SELECT * FROM position_choices WHERE ordering = 'earlier') earlier USING (cyear, pers_id)
WHERE present.pers_nbr IS DISTINCT FROM earlier.pers_nbr
