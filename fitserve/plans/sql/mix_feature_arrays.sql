-- Every mix test's eight features as one array; null becomes NaN.
SELECT sample_id,
  [coalesce(CAST(Cement AS DOUBLE), 'NaN'::DOUBLE), coalesce(CAST(BlastFurnaceSlag AS DOUBLE), 'NaN'::DOUBLE),
   coalesce(CAST(FlyAsh AS DOUBLE), 'NaN'::DOUBLE), coalesce(CAST(Water AS DOUBLE), 'NaN'::DOUBLE),
   coalesce(CAST(Superplasticizer AS DOUBLE), 'NaN'::DOUBLE), coalesce(CAST(CoarseAggregate AS DOUBLE), 'NaN'::DOUBLE),
   coalesce(CAST(FineAggregate AS DOUBLE), 'NaN'::DOUBLE), coalesce(CAST(Age AS DOUBLE), 'NaN'::DOUBLE)] AS features
FROM mix_tests
