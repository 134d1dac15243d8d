SELECT * FROM flagged_records
