-- Buckets change where rows lie, not which rows there are.
SELECT * FROM position_star
