-- Assignments in force on the census date.
SELECT * FROM primary_assignment WHERE make_date(cyear, 10, 1) BETWEEN start_date AND end_date
