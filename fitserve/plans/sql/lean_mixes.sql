-- Specimens that no other beats in cement, age and strength together.
WITH specimens AS (
    SELECT DISTINCT sample_id, Cement, BlastFurnaceSlag, FlyAsh, Water, Superplasticizer,
           CoarseAggregate, FineAggregate, Age, Strength
    FROM mix_tests
    WHERE isfinite(Cement) AND isfinite(BlastFurnaceSlag) AND isfinite(FlyAsh) AND isfinite(Water)
      AND isfinite(Superplasticizer) AND isfinite(CoarseAggregate) AND isfinite(FineAggregate)
      AND isfinite(Strength) AND least(Cement, BlastFurnaceSlag, FlyAsh, Water, Superplasticizer,
                                       CoarseAggregate, FineAggregate, Strength) >= 0 AND Age >= 0
)
SELECT * FROM specimens s
WHERE NOT EXISTS (
    SELECT 1 FROM specimens o
    WHERE o.Cement <= s.Cement AND o.Age <= s.Age AND o.Strength >= s.Strength
      AND (o.Cement < s.Cement OR o.Age < s.Age OR o.Strength > s.Strength))
