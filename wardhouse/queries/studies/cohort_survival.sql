WITH followed AS (
    SELECT gender, coalesce(death_date, period_end) - index_date AS days, death_date
    FROM members JOIN persons USING (patient) LEFT JOIN periods USING (patient) WHERE days >= 0
), steps AS (
    SELECT
        gender, days::INT AS follow_up_days,
        (SELECT count(*) FROM followed o WHERE o.gender = f.gender AND o.days >= f.days) AS at_risk,
        count(*) AS deaths
    FROM followed f WHERE death_date IS NOT NULL GROUP BY gender, days
)
SELECT *, product(1 - deaths / at_risk) OVER (PARTITION BY gender ORDER BY follow_up_days) AS survival
FROM steps
