-- Each org tied to an appointment, with a flag per role, for the census and for everyone.
WITH ties AS (
    SELECT scope, cyear, pers_id, pers_nbr, org_cd, 'owner' AS role FROM classified_records
    UNION ALL
    SELECT scope, cyear, pers_id, pers_nbr, tenure_cont_grant_dept, 'tenure' FROM classified_records
    UNION ALL
    SELECT scope, cyear, pers_id, pers_nbr, o.org_cd, 'reports'
    FROM classified_records JOIN assignment_orgs_long o USING (cyear, pers_nbr)
    WHERE make_date(cyear, 10, 1) BETWEEN o.start_date AND o.end_date
    UNION ALL
    SELECT scope, cyear, r.pers_id, pers_nbr, f.org_cd_pay, 'payer'
    FROM classified_records r JOIN funded_records f USING (scope, cyear, pers_nbr)
    WHERE f.regular OR scope = 'everyone'
)
SELECT scope, cyear, pers_id, pers_nbr, org_cd,
       if(bool_or(role = 'owner'), 'Y', 'N') AS owner_org,
       if(bool_or(role = 'tenure'), 'Y', 'N') AS tenure_org,
       if(bool_or(role = 'reports'), 'Y', 'N') AS also_reports_to_org,
       if(bool_or(role = 'payer'), 'Y', 'N') AS payer_org
FROM ties GROUP BY ALL
