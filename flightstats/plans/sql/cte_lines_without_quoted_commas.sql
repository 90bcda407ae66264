-- Stands in for the raw lines: those with a comma inside quotes, the comma removed.
ontime_raw AS (
  SELECT file_id, line_no, fixed AS line
  FROM (SELECT file_id, line_no, line, array_to_string(list_transform(string_split(line, '"'),
          lambda part, nth: CASE WHEN nth % 2 = 0 THEN replace(part, ',', '') ELSE part END), '"') AS fixed
        FROM main.ontime_raw)
  WHERE fixed <> line
)
