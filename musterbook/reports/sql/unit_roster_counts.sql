SELECT cyear, org_cd, count(DISTINCT pers_id) AS people,
       count(DISTINCT pers_id) FILTER (owner_org = 'Y') AS owned,
       count(DISTINCT pers_id) FILTER (tenure_org = 'Y') AS tenure_homed,
       count(DISTINCT pers_id) FILTER (also_reports_to_org = 'Y') AS also_reporting,
       count(DISTINCT pers_id) FILTER (payer_org = 'Y') AS paid,
       count(DISTINCT pers_id) FILTER ('Y' IN (payer_org, owner_org)) - owned AS paid_not_owned
FROM employee_org_relation WHERE pers_id IS NOT NULL GROUP BY cyear, org_cd
