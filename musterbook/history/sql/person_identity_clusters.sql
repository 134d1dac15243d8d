WITH RECURSIVE marks AS (
    SELECT pers_id, 'appointment ' || pers_nbr AS mark FROM crosswalk WHERE pers_id IS NOT NULL
    UNION
    SELECT pers_id, 'tax id ' || ssn FROM person
), reached AS (
    SELECT pers_id, pers_id AS other FROM marks
    UNION
    SELECT r.pers_id, far.pers_id FROM reached r JOIN marks near ON near.pers_id = r.other JOIN marks far ON far.mark = near.mark
)
SELECT pers_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY pers_id
