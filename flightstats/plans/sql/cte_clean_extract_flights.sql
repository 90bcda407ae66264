-- Clean flights of the extracted records: header rows dropped; each field
-- null when missing (null, blank or the text null), else unquoted and typed.
flights AS (
  SELECT batch_file,
    CASE WHEN regexp_full_match(CASE WHEN starts_with(airline_id, '"') OR ends_with(airline_id, '"') THEN replace(airline_id, '"', '') ELSE airline_id END, '-?[0-9]+') THEN TRY_CAST(CASE WHEN starts_with(airline_id, '"') OR ends_with(airline_id, '"') THEN replace(airline_id, '"', '') ELSE airline_id END AS INTEGER) END AS airline_id,
    CASE WHEN carrier IS NULL OR carrier = 'null' OR regexp_full_match(carrier, '[\x00-\x20]*') THEN NULL ELSE CASE WHEN starts_with(carrier, '"') OR ends_with(carrier, '"') THEN replace(carrier, '"', '') ELSE carrier END END AS carrier,
    CASE WHEN flight_num IS NULL OR flight_num = 'null' OR regexp_full_match(flight_num, '[\x00-\x20]*') THEN NULL ELSE CASE WHEN starts_with(flight_num, '"') OR ends_with(flight_num, '"') THEN replace(flight_num, '"', '') ELSE flight_num END END AS flight_num,
    CASE WHEN regexp_full_match(CASE WHEN starts_with(flight_date, '"') OR ends_with(flight_date, '"') THEN replace(flight_date, '"', '') ELSE flight_date END, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(CASE WHEN starts_with(flight_date, '"') OR ends_with(flight_date, '"') THEN replace(flight_date, '"', '') ELSE flight_date END AS DATE) END AS flight_date,
    CASE WHEN origin IS NULL OR origin = 'null' OR regexp_full_match(origin, '[\x00-\x20]*') THEN NULL ELSE CASE WHEN starts_with(origin, '"') OR ends_with(origin, '"') THEN replace(origin, '"', '') ELSE origin END END AS origin,
    CASE WHEN dest IS NULL OR dest = 'null' OR regexp_full_match(dest, '[\x00-\x20]*') THEN NULL ELSE CASE WHEN starts_with(dest, '"') OR ends_with(dest, '"') THEN replace(dest, '"', '') ELSE dest END END AS dest,
    CASE WHEN dep_time IS NULL OR dep_time = 'null' OR regexp_full_match(dep_time, '[\x00-\x20]*') THEN NULL ELSE CASE WHEN starts_with(dep_time, '"') OR ends_with(dep_time, '"') THEN replace(dep_time, '"', '') ELSE dep_time END END AS dep_time,
    CASE WHEN regexp_full_match(CASE WHEN starts_with(dep_delay, '"') OR ends_with(dep_delay, '"') THEN replace(dep_delay, '"', '') ELSE dep_delay END, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(CASE WHEN starts_with(dep_delay, '"') OR ends_with(dep_delay, '"') THEN replace(dep_delay, '"', '') ELSE dep_delay END AS DOUBLE) END AS dep_delay,
    CASE WHEN arr_time IS NULL OR arr_time = 'null' OR regexp_full_match(arr_time, '[\x00-\x20]*') THEN NULL ELSE CASE WHEN starts_with(arr_time, '"') OR ends_with(arr_time, '"') THEN replace(arr_time, '"', '') ELSE arr_time END END AS arr_time,
    CASE WHEN regexp_full_match(CASE WHEN starts_with(arr_delay, '"') OR ends_with(arr_delay, '"') THEN replace(arr_delay, '"', '') ELSE arr_delay END, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(CASE WHEN starts_with(arr_delay, '"') OR ends_with(arr_delay, '"') THEN replace(arr_delay, '"', '') ELSE arr_delay END AS DOUBLE) END AS arr_delay,
    CASE WHEN regexp_full_match(CASE WHEN starts_with(cancelled, '"') OR ends_with(cancelled, '"') THEN replace(cancelled, '"', '') ELSE cancelled END, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(CASE WHEN starts_with(cancelled, '"') OR ends_with(cancelled, '"') THEN replace(cancelled, '"', '') ELSE cancelled END AS DOUBLE) END AS cancelled
  FROM ontime_extract
  WHERE NOT coalesce(contains(CASE WHEN airline_id IS NULL OR airline_id = 'null' OR regexp_full_match(airline_id, '[\x00-\x20]*') THEN NULL ELSE CASE WHEN starts_with(airline_id, '"') OR ends_with(airline_id, '"') THEN replace(airline_id, '"', '') ELSE airline_id END END, 'AirlineID'), false)
)
