-- Walk upwards from every org; no shortest path is longer than the number of orgs it can reach.
WITH RECURSIVE reachable AS (
    SELECT cyear, org_code, org_code AS ancestor_code FROM org_master
    UNION
    SELECT r.cyear, r.org_code, o.parent_org_code
    FROM reachable r JOIN org_master o ON o.cyear = r.cyear AND o.org_code = r.ancestor_code
    WHERE o.parent_org_code IS NOT NULL
), walks AS (
    SELECT cyear, org_code, org_code AS ancestor_code, 0 AS depth, count(*) AS longest FROM reachable GROUP BY ALL
    UNION
    SELECT w.cyear, w.org_code, o.parent_org_code, w.depth + 1, w.longest
    FROM walks w JOIN org_master o ON o.cyear = w.cyear AND o.org_code = w.ancestor_code
    WHERE o.parent_org_code IS NOT NULL AND w.depth < w.longest
)
SELECT cyear, org_code, ancestor_code, min(depth) AS depth,
       bool_or(org_code = ancestor_code AND max(depth) > 0) OVER (PARTITION BY cyear, org_code) AS in_loop
FROM walks GROUP BY cyear, org_code, ancestor_code
