-- Per extracted file: rows, header rows, and non-header rows with bad airports, delays, dates or quotes.
WITH checks AS (
  SELECT batch_file,
         coalesce(contains(CASE WHEN airline_id IS NULL OR airline_id = 'null' OR regexp_full_match(airline_id, '[\x00-\x20]*') THEN NULL WHEN starts_with(airline_id, '"') OR ends_with(airline_id, '"') THEN replace(airline_id, '"', '') ELSE airline_id END, 'AirlineID'), false) AS is_header,
         NOT (coalesce(length(CASE WHEN origin IS NULL OR origin = 'null' OR regexp_full_match(origin, '[\x00-\x20]*') THEN NULL WHEN starts_with(origin, '"') OR ends_with(origin, '"') THEN replace(origin, '"', '') ELSE origin END) = 3, false) AND coalesce(length(CASE WHEN dest IS NULL OR dest = 'null' OR regexp_full_match(dest, '[\x00-\x20]*') THEN NULL WHEN starts_with(dest, '"') OR ends_with(dest, '"') THEN replace(dest, '"', '') ELSE dest END) = 3, false)) AS bad_airport,
         coalesce((CASE WHEN dep_delay IS NULL OR dep_delay = 'null' OR regexp_full_match(dep_delay, '[\x00-\x20]*') THEN NULL WHEN starts_with(dep_delay, '"') OR ends_with(dep_delay, '"') THEN replace(dep_delay, '"', '') ELSE dep_delay END) IS NOT NULL AND NOT regexp_full_match(CASE WHEN dep_delay IS NULL OR dep_delay = 'null' OR regexp_full_match(dep_delay, '[\x00-\x20]*') THEN NULL WHEN starts_with(dep_delay, '"') OR ends_with(dep_delay, '"') THEN replace(dep_delay, '"', '') ELSE dep_delay END, '-?[0-9]+(\.[0-9]+)?'), false) OR coalesce((CASE WHEN arr_delay IS NULL OR arr_delay = 'null' OR regexp_full_match(arr_delay, '[\x00-\x20]*') THEN NULL WHEN starts_with(arr_delay, '"') OR ends_with(arr_delay, '"') THEN replace(arr_delay, '"', '') ELSE arr_delay END) IS NOT NULL AND NOT regexp_full_match(CASE WHEN arr_delay IS NULL OR arr_delay = 'null' OR regexp_full_match(arr_delay, '[\x00-\x20]*') THEN NULL WHEN starts_with(arr_delay, '"') OR ends_with(arr_delay, '"') THEN replace(arr_delay, '"', '') ELSE arr_delay END, '-?[0-9]+(\.[0-9]+)?'), false) AS bad_delay,
         coalesce((CASE WHEN flight_date IS NULL OR flight_date = 'null' OR regexp_full_match(flight_date, '[\x00-\x20]*') THEN NULL WHEN starts_with(flight_date, '"') OR ends_with(flight_date, '"') THEN replace(flight_date, '"', '') ELSE flight_date END) IS NOT NULL AND TRY_CAST(CASE WHEN regexp_full_match(CASE WHEN flight_date IS NULL OR flight_date = 'null' OR regexp_full_match(flight_date, '[\x00-\x20]*') THEN NULL WHEN starts_with(flight_date, '"') OR ends_with(flight_date, '"') THEN replace(flight_date, '"', '') ELSE flight_date END, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CASE WHEN flight_date IS NULL OR flight_date = 'null' OR regexp_full_match(flight_date, '[\x00-\x20]*') THEN NULL WHEN starts_with(flight_date, '"') OR ends_with(flight_date, '"') THEN replace(flight_date, '"', '') ELSE flight_date END END AS DATE) IS NULL, false) AS bad_date,
         coalesce(starts_with(airline_id, '"') OR ends_with(airline_id, '"'), false) OR coalesce(starts_with(carrier, '"') OR ends_with(carrier, '"'), false) OR coalesce(starts_with(flight_num, '"') OR ends_with(flight_num, '"'), false) OR coalesce(starts_with(flight_date, '"') OR ends_with(flight_date, '"'), false) OR coalesce(starts_with(origin, '"') OR ends_with(origin, '"'), false) OR coalesce(starts_with(dest, '"') OR ends_with(dest, '"'), false) OR coalesce(starts_with(dep_time, '"') OR ends_with(dep_time, '"'), false) OR coalesce(starts_with(dep_delay, '"') OR ends_with(dep_delay, '"'), false) OR coalesce(starts_with(arr_time, '"') OR ends_with(arr_time, '"'), false) OR coalesce(starts_with(arr_delay, '"') OR ends_with(arr_delay, '"'), false) OR coalesce(starts_with(cancelled, '"') OR ends_with(cancelled, '"'), false) AS quoted
  FROM ontime_extract
)
SELECT batch_file, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE is_header) AS header_rows,
       COUNT(*) FILTER (WHERE NOT is_header AND bad_airport) AS bad_airport_rows,
       COUNT(*) FILTER (WHERE NOT is_header AND bad_delay) AS bad_delay_rows,
       COUNT(*) FILTER (WHERE NOT is_header AND bad_date) AS bad_date_rows,
       COUNT(*) FILTER (WHERE NOT is_header AND quoted) AS quoted_rows
FROM checks GROUP BY batch_file
