-- The rows of the research release for groups of five, under their person ids instead of pseudonyms.
WITH people AS (
    SELECT cyear, pers_id, employee_category, gender, (floor(age / 10) * 10)::INT AS age_band, mau_code, ethnic,
           (anl_sal - ((anl_sal % 10000) + 10000) % 10000)::BIGINT AS salary_band
    FROM person_position_job WHERE ipeds_flag = 'Y'
    QUALIFY row_number() OVER (
        PARTITION BY cyear, pers_id ORDER BY anl_sal DESC, employee_category, gender, age, mau_code, ethnic
    ) = 1
), five AS (
    SELECT *, count(*) OVER (PARTITION BY cyear, employee_category, gender, age_band, mau_code, ethnic) >= 5 AS by_five
    FROM people
), four AS (
    SELECT *, by_five OR count(*) OVER (PARTITION BY by_five, cyear, employee_category, gender, age_band, mau_code) >= 5
              AS by_four
    FROM five
), three AS (
    SELECT *, by_four OR count(*) OVER (PARTITION BY by_four, cyear, employee_category, gender, age_band) >= 5 AS by_three
    FROM four
), two AS (
    SELECT *, by_three OR count(*) OVER (PARTITION BY by_three, cyear, employee_category, gender) >= 5 AS by_two FROM three
), one AS (
    SELECT *, by_two OR count(*) OVER (PARTITION BY by_two, cyear, employee_category) >= 5 AS by_one FROM two
)
SELECT cyear, pers_id, 1 + by_two::INT + by_three::INT + by_four::INT + by_five::INT AS traits_shown, employee_category,
       CASE WHEN by_two THEN gender END AS gender, CASE WHEN by_three THEN age_band END AS age_band,
       CASE WHEN by_four THEN mau_code END AS mau_code, CASE WHEN by_five THEN ethnic END AS ethnic, salary_band
FROM one WHERE by_one
