-- Mean measures over all cleaned athlete rows.
SELECT avg(age) AS avg_age, avg(height) AS avg_height, avg(weight) AS avg_weight FROM @include(athlete_clean)
