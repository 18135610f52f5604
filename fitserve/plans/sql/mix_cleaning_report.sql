-- Rows read, rows with a null or (only) a NaN among the nine measures, clean rows,
-- and rows beyond the first copy of each distinct row.
WITH flagged AS (
  SELECT (Cement IS NULL OR BlastFurnaceSlag IS NULL OR FlyAsh IS NULL OR Water IS NULL
          OR Superplasticizer IS NULL OR CoarseAggregate IS NULL OR FineAggregate IS NULL
          OR Age IS NULL OR Strength IS NULL) AS has_null,
         (isnan(Cement) OR isnan(BlastFurnaceSlag) OR isnan(FlyAsh) OR isnan(Water)
          OR isnan(Superplasticizer) OR isnan(CoarseAggregate) OR isnan(FineAggregate)
          OR isnan(Strength)) AS has_nan
  FROM mix_tests),
counts AS (
  SELECT count(*) AS input_rows,
         count(*) FILTER (WHERE has_null) AS null_rows,
         count(*) FILTER (WHERE NOT has_null AND has_nan) AS nan_rows
  FROM flagged)
SELECT input_rows, null_rows, nan_rows, input_rows - null_rows - nan_rows AS clean_rows,
       input_rows - (SELECT count(*) FROM (SELECT DISTINCT * FROM mix_tests)) AS repeated_rows
FROM counts
