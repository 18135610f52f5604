-- Accuracy and true-class-weighted F1, precision and recall of the stand-in rule.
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
scored AS (
  SELECT Strength, CASE WHEN Strength >= 100 THEN 'C100/115_plus' WHEN Strength >= 90 THEN 'C90/105' WHEN Strength >= 80 THEN 'C80/95'
      WHEN Strength >= 70 THEN 'C70/85' WHEN Strength >= 60 THEN 'C60/75' WHEN Strength >= 55 THEN 'C55/67' WHEN Strength >= 50 THEN 'C50/60'
      WHEN Strength >= 45 THEN 'C45/55' WHEN Strength >= 40 THEN 'C40/50' WHEN Strength >= 35 THEN 'C35/45' WHEN Strength >= 30 THEN 'C30/37'
      WHEN Strength >= 25 THEN 'C25/30' WHEN Strength >= 20 THEN 'C20/25' WHEN Strength >= 16 THEN 'C16/20' WHEN Strength >= 12 THEN 'C12/15'
      ELSE 'below_C12/15' END AS true_class,
         CASE WHEN Water <> 0 AND Age + 8 <> 0
              THEN 22 * (Cement + BlastFurnaceSlag / 2 + FlyAsh / 4) / Water * Age / (Age + 8) END AS p
  FROM clean WHERE CASE WHEN CAST('0x' || substr(md5('42:' || CAST(sample_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 80 THEN 'train' ELSE 'test' END = 'test'),
test AS (SELECT Strength, true_class, p, CASE WHEN p >= 100 THEN 'C100/115_plus' WHEN p >= 90 THEN 'C90/105' WHEN p >= 80 THEN 'C80/95'
      WHEN p >= 70 THEN 'C70/85' WHEN p >= 60 THEN 'C60/75' WHEN p >= 55 THEN 'C55/67' WHEN p >= 50 THEN 'C50/60'
      WHEN p >= 45 THEN 'C45/55' WHEN p >= 40 THEN 'C40/50' WHEN p >= 35 THEN 'C35/45' WHEN p >= 30 THEN 'C30/37'
      WHEN p >= 25 THEN 'C25/30' WHEN p >= 20 THEN 'C20/25' WHEN p >= 16 THEN 'C16/20' WHEN p >= 12 THEN 'C12/15'
      ELSE 'below_C12/15' END AS predicted_class
         FROM scored WHERE p IS NOT NULL AND isfinite(p)),
n AS (SELECT true_class AS c, count(*) AS n, count(*) FILTER (WHERE predicted_class = true_class) AS tp
      FROM test GROUP BY 1),
m AS (SELECT predicted_class AS c, count(*) AS m FROM test GROUP BY 1),
pc AS (
  SELECT n.c, n.n, coalesce(m.m, 0) AS m, n.tp,
         CASE WHEN coalesce(m.m, 0) > 0 THEN n.tp / m.m ELSE 0.0 END AS precision,
         n.tp / n.n AS recall
  FROM n LEFT JOIN m USING (c)),
scores AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
  FROM pc)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, sum(tp) / sum(n) AS accuracy,
       sum(n * f1) / sum(n) AS weighted_f1, sum(n * precision) / sum(n) AS weighted_precision,
       sum(n * recall) / sum(n) AS weighted_recall
FROM scores
