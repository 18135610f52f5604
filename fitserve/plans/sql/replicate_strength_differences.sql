WITH specimens AS (
    SELECT DISTINCT ON (sample_id) * FROM mix_tests
    WHERE isfinite(Cement) AND isfinite(BlastFurnaceSlag) AND isfinite(FlyAsh) AND isfinite(Water)
        AND isfinite(Superplasticizer) AND isfinite(CoarseAggregate) AND isfinite(FineAggregate)
        AND Age IS NOT NULL AND isfinite(Strength)
), pairs AS (
    SELECT sample_id AS first_id, lead(sample_id) OVER mix AS second_id,
        lab_code AS first_lab, lead(lab_code) OVER mix AS second_lab,
        Strength AS first_strength, lead(Strength) OVER mix AS second_strength
    FROM specimens
    WINDOW mix AS (
        PARTITION BY Cement, BlastFurnaceSlag, FlyAsh, Water, Superplasticizer, CoarseAggregate,
            FineAggregate, Age
        ORDER BY tested_at NULLS LAST, sample_id)
)
SELECT *, abs(first_strength - second_strength) AS difference,
    abs(first_strength - second_strength)
        / nullif(abs((first_strength + second_strength) / 2), 0) AS relative_difference
FROM pairs
WHERE second_id IS NOT NULL
