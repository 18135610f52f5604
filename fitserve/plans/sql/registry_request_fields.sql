-- Required payload fields, in order, of every serving or staging model.
SELECT model_name, CAST(generate_subscripts(features, 1) - 1 AS INTEGER) AS position,
       unnest(features) AS field, 'double' AS field_type
FROM model_registry WHERE status IN ('serving', 'staging')
