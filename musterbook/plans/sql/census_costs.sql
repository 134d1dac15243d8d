-- Booked cost lines in force on the census date.
SELECT * FROM cost_distribution
WHERE lbr_dstr_tbl_typ = 'DIST' AND make_date(cyear, 10, 1) BETWEEN start_date AND end_date
