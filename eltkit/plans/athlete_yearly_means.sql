-- Mean measures per games year over cleaned athlete rows.
SELECT year, avg(age) AS avg_age, avg(height) AS avg_height, avg(weight) AS avg_weight
FROM @include(athlete_clean) GROUP BY year
