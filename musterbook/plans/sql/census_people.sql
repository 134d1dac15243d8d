-- Personal details in force on the census date.
SELECT * FROM person WHERE make_date(cyear, 10, 1) BETWEEN start_date AND end_date
