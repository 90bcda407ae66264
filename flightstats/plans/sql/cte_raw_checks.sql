-- Raw lines with the flags behind every quarantine reason.
raw_checks AS (
  SELECT file_id, line_no, line,
         coalesce(contains(CASE WHEN airline_id IS NULL OR airline_id = 'null' OR regexp_full_match(airline_id, '[\x00-\x20]*') THEN NULL WHEN starts_with(airline_id, '"') OR ends_with(airline_id, '"') THEN replace(airline_id, '"', '') ELSE airline_id END, 'AirlineID'), false) AS is_header,
         regexp_full_match(line, '[\x00-\x20]*') AS is_blank,
         len(string_split(line, ',')) < 42 AS is_short,
         TRY_CAST(CASE WHEN regexp_full_match(CASE WHEN flight_date IS NULL OR flight_date = 'null' OR regexp_full_match(flight_date, '[\x00-\x20]*') THEN NULL WHEN starts_with(flight_date, '"') OR ends_with(flight_date, '"') THEN replace(flight_date, '"', '') ELSE flight_date END, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CASE WHEN flight_date IS NULL OR flight_date = 'null' OR regexp_full_match(flight_date, '[\x00-\x20]*') THEN NULL WHEN starts_with(flight_date, '"') OR ends_with(flight_date, '"') THEN replace(flight_date, '"', '') ELSE flight_date END END AS DATE) IS NULL AS bad_date,
         NOT (coalesce(length(CASE WHEN origin IS NULL OR origin = 'null' OR regexp_full_match(origin, '[\x00-\x20]*') THEN NULL WHEN starts_with(origin, '"') OR ends_with(origin, '"') THEN replace(origin, '"', '') ELSE origin END) = 3, false) AND coalesce(length(CASE WHEN dest IS NULL OR dest = 'null' OR regexp_full_match(dest, '[\x00-\x20]*') THEN NULL WHEN starts_with(dest, '"') OR ends_with(dest, '"') THEN replace(dest, '"', '') ELSE dest END) = 3, false)) AS bad_airport,
         coalesce(((CASE WHEN dep_delay IS NULL OR dep_delay = 'null' OR regexp_full_match(dep_delay, '[\x00-\x20]*') THEN NULL WHEN starts_with(dep_delay, '"') OR ends_with(dep_delay, '"') THEN replace(dep_delay, '"', '') ELSE dep_delay END) IS NOT NULL AND NOT regexp_full_match(CASE WHEN dep_delay IS NULL OR dep_delay = 'null' OR regexp_full_match(dep_delay, '[\x00-\x20]*') THEN NULL WHEN starts_with(dep_delay, '"') OR ends_with(dep_delay, '"') THEN replace(dep_delay, '"', '') ELSE dep_delay END, '-?[0-9]+(\.[0-9]+)?')), false) OR coalesce(((CASE WHEN arr_delay IS NULL OR arr_delay = 'null' OR regexp_full_match(arr_delay, '[\x00-\x20]*') THEN NULL WHEN starts_with(arr_delay, '"') OR ends_with(arr_delay, '"') THEN replace(arr_delay, '"', '') ELSE arr_delay END) IS NOT NULL AND NOT regexp_full_match(CASE WHEN arr_delay IS NULL OR arr_delay = 'null' OR regexp_full_match(arr_delay, '[\x00-\x20]*') THEN NULL WHEN starts_with(arr_delay, '"') OR ends_with(arr_delay, '"') THEN replace(arr_delay, '"', '') ELSE arr_delay END, '-?[0-9]+(\.[0-9]+)?')), false) OR coalesce(((CASE WHEN cancelled IS NULL OR cancelled = 'null' OR regexp_full_match(cancelled, '[\x00-\x20]*') THEN NULL WHEN starts_with(cancelled, '"') OR ends_with(cancelled, '"') THEN replace(cancelled, '"', '') ELSE cancelled END) IS NOT NULL AND NOT regexp_full_match(CASE WHEN cancelled IS NULL OR cancelled = 'null' OR regexp_full_match(cancelled, '[\x00-\x20]*') THEN NULL WHEN starts_with(cancelled, '"') OR ends_with(cancelled, '"') THEN replace(cancelled, '"', '') ELSE cancelled END, '-?[0-9]+(\.[0-9]+)?')), false) AS bad_number
  FROM (SELECT file_id, line_no, line, t[8] AS airline_id,
         t[6] AS flight_date,
         t[12] AS origin,
         t[19] AS dest,
         t[28] AS dep_delay,
         t[39] AS arr_delay,
         t[42] AS cancelled
        FROM (SELECT file_id, line_no, line, string_split(line, ',') AS t FROM ontime_raw))
)
