-- Clean mix tests per strength class, sorted by class name.
WITH clean AS (
  SELECT sample_id,
    CAST(Cement AS DOUBLE) AS Cement, CAST(BlastFurnaceSlag AS DOUBLE) AS BlastFurnaceSlag,
    CAST(FlyAsh AS DOUBLE) AS FlyAsh, CAST(Water AS DOUBLE) AS Water,
    CAST(Superplasticizer AS DOUBLE) AS Superplasticizer, CAST(CoarseAggregate AS DOUBLE) AS CoarseAggregate,
    CAST(FineAggregate AS DOUBLE) AS FineAggregate, CAST(Age AS DOUBLE) AS Age,
    CAST(Strength AS DOUBLE) AS Strength
  FROM mix_tests
  WHERE Cement IS NOT NULL AND NOT isnan(Cement) AND BlastFurnaceSlag IS NOT NULL AND NOT isnan(BlastFurnaceSlag)
    AND FlyAsh IS NOT NULL AND NOT isnan(FlyAsh) AND Water IS NOT NULL AND NOT isnan(Water)
    AND Superplasticizer IS NOT NULL AND NOT isnan(Superplasticizer)
    AND CoarseAggregate IS NOT NULL AND NOT isnan(CoarseAggregate)
    AND FineAggregate IS NOT NULL AND NOT isnan(FineAggregate)
    AND Age IS NOT NULL AND Strength IS NOT NULL AND NOT isnan(Strength))
SELECT CASE WHEN Strength >= 100 THEN 'C100/115_plus' WHEN Strength >= 90 THEN 'C90/105' WHEN Strength >= 80 THEN 'C80/95'
      WHEN Strength >= 70 THEN 'C70/85' WHEN Strength >= 60 THEN 'C60/75' WHEN Strength >= 55 THEN 'C55/67' WHEN Strength >= 50 THEN 'C50/60'
      WHEN Strength >= 45 THEN 'C45/55' WHEN Strength >= 40 THEN 'C40/50' WHEN Strength >= 35 THEN 'C35/45' WHEN Strength >= 30 THEN 'C30/37'
      WHEN Strength >= 25 THEN 'C25/30' WHEN Strength >= 20 THEN 'C20/25' WHEN Strength >= 16 THEN 'C16/20' WHEN Strength >= 12 THEN 'C12/15'
      ELSE 'below_C12/15' END AS concrete_class, count(*) AS rows
FROM clean GROUP BY 1 ORDER BY 1
