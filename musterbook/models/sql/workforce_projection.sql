WITH RECURSIVE categories AS (
    SELECT category,
           coalesce(sum(people) FILTER (from_category = 'Absent'), 0)
               / (SELECT count(DISTINCT cyear) FROM workforce_flow) AS entrants,
           coalesce(sum(people) FILTER (cyear = (SELECT max(cyear) FROM workforce_flow)), 0)::DOUBLE AS headcount
    FROM (SELECT DISTINCT unnest([from_category, to_category]) AS category FROM workforce_flow)
    LEFT JOIN workforce_flow ON to_category = category
    WHERE category <> 'Absent' GROUP BY category
), rates AS (
    SELECT from_category, to_category, sum(people) / sum(sum(people)) OVER (PARTITION BY from_category) AS rate
    FROM workforce_flow GROUP BY from_category, to_category
    UNION ALL
    SELECT category, category, 0 FROM categories
), steps AS (
    SELECT category, 0 AS step, headcount FROM categories
    UNION ALL
    SELECT c.category, s.step + 1, c.entrants + sum(s.headcount * r.rate)
    FROM steps s JOIN rates r ON r.from_category = s.category JOIN categories c ON c.category = r.to_category
    WHERE s.step < 10 GROUP BY c.category, s.step, c.entrants
)
SELECT category AS employee_category, (SELECT max(cyear) FROM workforce_flow) + step AS projected_year, headcount
FROM steps WHERE step > 0
