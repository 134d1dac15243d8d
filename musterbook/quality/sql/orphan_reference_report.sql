SELECT cyear, pers_nbr, missing, count(*) AS row_count
FROM (
    SELECT cyear, pers_nbr, 'crosswalk' AS missing FROM census_assignments ANTI JOIN crosswalk USING (cyear, pers_nbr)
    UNION ALL
    SELECT cyear, pers_nbr, 'person' FROM census_assignments SEMI JOIN crosswalk USING (cyear, pers_nbr)
    ANTI JOIN (SELECT cyear, pers_nbr FROM crosswalk JOIN census_people USING (cyear, pers_id)) USING (cyear, pers_nbr)
    UNION ALL SELECT cyear, pers_nbr, 'job' FROM census_assignments ANTI JOIN census_jobs USING (cyear, job_cd)
    UNION ALL SELECT cyear, pers_nbr, 'pay' FROM census_assignments ANTI JOIN census_salaries USING (cyear, pers_nbr)
    UNION ALL SELECT cyear, pers_nbr, 'action' FROM census_assignments ANTI JOIN census_actions USING (cyear, pers_nbr)
    UNION ALL
    SELECT a.cyear, pers_nbr, 'org' FROM census_assignments a
    ANTI JOIN org_hierarchy h ON h.cyear = a.cyear AND h.org_code = a.org_cd
)
GROUP BY ALL
