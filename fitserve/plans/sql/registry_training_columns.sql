-- Whether each registry model's training table has its features and its target
-- (the strength class is derived from Strength, so Strength is checked).
WITH cols AS (
  SELECT 'mix_tests' AS t, column_name AS c FROM (DESCRIBE mix_tests)
  UNION ALL SELECT 'news_articles', column_name FROM (DESCRIBE news_articles)),
wanted AS (
  SELECT model_name, target,
         unnest(list_append(features, CASE WHEN target = 'concrete_class' THEN 'Strength' ELSE target END)) AS col
  FROM model_registry)
SELECT model_name, col AS "column",
       EXISTS (SELECT 1 FROM cols
               WHERE cols.t = CASE WHEN target IN ('Strength', 'concrete_class') THEN 'mix_tests'
                                   WHEN target = 'shares' THEN 'news_articles' END
                 AND cols.c = wanted.col) AS present
FROM wanted
