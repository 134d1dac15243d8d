-- Salaries are in cents and working time in hundredths of a percent, so that the rounding is exact.
WITH kept AS (
    SELECT cyear, pers_nbr, mau_code, (anl_sal * 100)::HUGEINT AS cents, (capc_util_lvl * 100.0)::HUGEINT AS share
    FROM person_position_job WHERE anl_sal > 0 AND capc_util_lvl > 0
    QUALIFY row_number() OVER (PARTITION BY cyear, pers_nbr ORDER BY cents DESC, share DESC, mau_code NULLS LAST) = 1
), pairs AS (
    SELECT coalesce(n.cyear, o.cyear + 1) AS cyear, n.mau_code AS new_unit, o.mau_code AS old_unit,
           n.cents AS new_cents, o.cents AS old_cents,
           n.cents + o.cents IS NOT NULL AND new_unit IS DISTINCT FROM old_unit AS moved,
           sign(n.share - o.share) * ((2 * o.cents * abs(n.share - o.share) + o.share) // (2 * o.share)) AS for_time
    FROM kept n FULL JOIN kept o ON n.pers_nbr = o.pers_nbr AND n.cyear = o.cyear + 1
), ledger AS (
    SELECT cyear, old_unit AS mau_code, old_cents AS opening, if(new_cents IS NULL, old_cents, 0) AS exits,
           if(moved, old_cents, 0) AS moved_out
    FROM pairs WHERE old_cents IS NOT NULL
    UNION ALL BY NAME
    SELECT cyear, new_unit AS mau_code, new_cents AS closing, if(old_cents IS NULL, new_cents, 0) AS entries,
           if(moved, old_cents, 0) AS moved_in, for_time AS time_effect, new_cents - old_cents - for_time AS rate_effect
    FROM pairs WHERE new_cents IS NOT NULL
)
SELECT cyear, mau_code, (coalesce(sum(COLUMNS(* EXCLUDE (cyear, mau_code))), 0)::DECIMAL(30, 0) * 0.01)::DECIMAL(22, 2)
FROM ledger WHERE cyear IN (SELECT cyear FROM kept) AND cyear - 1 IN (SELECT cyear FROM kept)
GROUP BY cyear, mau_code
