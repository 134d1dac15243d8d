WITH working AS (
    SELECT cyear, pers_nbr, org_cd FROM census_assignments JOIN census_actions USING (cyear, pers_nbr)
    WHERE emp_status_cd = '3'
)
SELECT a.cyear, a.ancestor_code AS org_code, count(DISTINCT a.org_code) AS subtree_orgs,
       count(DISTINCT w.pers_nbr) FILTER (a.depth = 0) AS direct_positions, count(DISTINCT w.pers_nbr) AS subtree_positions
FROM org_ancestors a LEFT JOIN working w ON w.cyear = a.cyear AND w.org_cd = a.org_code
GROUP BY a.cyear, a.ancestor_code HAVING min(a.depth) = 0
