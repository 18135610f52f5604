-- Valid data lines of the mix CSV exports as typed rows. A quoted cell is never a
-- number, so a line holding a double quote is never valid.
WITH lines AS (
  SELECT file_name, line_no, regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '') AS t
  FROM mix_csv_lines),
headers AS (
  SELECT file_name, list_transform(string_split(t, ','), lambda x: trim(x)) AS names FROM lines WHERE line_no = 1),
good_headers AS (
  SELECT file_name, names FROM headers
  WHERE len(names) = 9 AND list_sort(names) = list_sort(['Cement', 'BlastFurnaceSlag', 'FlyAsh', 'Water',
        'Superplasticizer', 'CoarseAggregate', 'FineAggregate', 'Age', 'Strength'])),
data AS (
  SELECT l.file_name, l.line_no, list_transform(string_split(l.t, ','), lambda x: trim(x)) AS f, h.names
  FROM lines l JOIN good_headers h USING (file_name)
  WHERE l.line_no > 1 AND trim(l.t) <> '' AND position('"' IN l.t) = 0),
valid AS (
  SELECT * FROM data
  WHERE len(f) = 9 AND f <> names
    AND len(list_filter(f, lambda x: x <> '' AND NOT regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0)
SELECT file_name, line_no,
  CAST(nullif(f[list_position(names, 'Cement')], '') AS DOUBLE) AS Cement,
  CAST(nullif(f[list_position(names, 'BlastFurnaceSlag')], '') AS DOUBLE) AS BlastFurnaceSlag,
  CAST(nullif(f[list_position(names, 'FlyAsh')], '') AS DOUBLE) AS FlyAsh,
  CAST(nullif(f[list_position(names, 'Water')], '') AS DOUBLE) AS Water,
  CAST(nullif(f[list_position(names, 'Superplasticizer')], '') AS DOUBLE) AS Superplasticizer,
  CAST(nullif(f[list_position(names, 'CoarseAggregate')], '') AS DOUBLE) AS CoarseAggregate,
  CAST(nullif(f[list_position(names, 'FineAggregate')], '') AS DOUBLE) AS FineAggregate,
  CAST(nullif(f[list_position(names, 'Age')], '') AS DOUBLE) AS Age,
  CAST(nullif(f[list_position(names, 'Strength')], '') AS DOUBLE) AS Strength
FROM valid
