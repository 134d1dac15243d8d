WITH views AS (
    SELECT cyear - delay AS cyear, pers_nbr, delay, min(org_cd) AS org_cd,
           list_sort(list(DISTINCT json_array(job_cd, org_cd, pos_nbr)::VARCHAR)) AS content
    FROM (SELECT *, unnest([0, 1]) AS delay FROM primary_assignment) a
    WHERE pos_nbr IS DISTINCT FROM 99999999 AND make_date(a.cyear - delay, 10, 1) BETWEEN start_date AND end_date
    GROUP BY ALL
)
SELECT cyear, pers_nbr,
       CASE WHEN f.content IS NULL THEN 'added' WHEN l.content IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       f.org_cd AS org_cd_first, l.org_cd AS org_cd_later
FROM (SELECT * FROM views WHERE delay = 0) f FULL JOIN (SELECT * FROM views WHERE delay = 1) l USING (cyear, pers_nbr)
WHERE f.content IS DISTINCT FROM l.content
  AND cyear IN (SELECT cyear FROM primary_assignment) AND cyear + 1 IN (SELECT cyear FROM primary_assignment)
