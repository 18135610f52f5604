-- Mean strength and rows per lab and month of test, beside the lab's mean over all months.
WITH counted AS (
    SELECT lab_code, CAST(date_trunc('month', tested_at) AS DATE) AS month, Strength
    FROM mix_tests
    WHERE Strength IS NOT NULL AND NOT isnan(Strength) AND tested_at IS NOT NULL
),
labs AS (
    SELECT lab_code, avg(Strength) AS lab_mean_strength FROM counted GROUP BY lab_code
)
SELECT c.lab_code, c.month, count(*) AS rows, avg(c.Strength) AS mean_strength,
       any_value(l.lab_mean_strength) AS lab_mean_strength
FROM counted c JOIN labs l ON c.lab_code IS NOT DISTINCT FROM l.lab_code
GROUP BY c.lab_code, c.month
