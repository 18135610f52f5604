-- Test error of always predicting the mean training strength.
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
    AND Age IS NOT NULL AND Strength IS NOT NULL AND NOT isnan(Strength)),
s AS (SELECT Strength, CASE WHEN CAST('0x' || substr(md5('42:' || CAST(sample_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 80 THEN 'train' ELSE 'test' END AS side FROM clean),
m AS (SELECT avg(Strength) AS train_mean FROM s WHERE side = 'train'),
t AS (SELECT Strength FROM s WHERE side = 'test')
SELECT m.train_mean, count(*) AS test_rows,
       sqrt(avg((t.Strength - m.train_mean) * (t.Strength - m.train_mean))) AS rmse,
       CASE WHEN var_pop(t.Strength) > 0
            THEN 1 - sum((t.Strength - m.train_mean) * (t.Strength - m.train_mean)) / (var_pop(t.Strength) * count(*))
       END AS r2
FROM t, m GROUP BY m.train_mean
